"""Reference implementation of the entity graph built from all raw sources."""

from collections import defaultdict
from itertools import product

from tests.plain import files, lists
from tests.plain.base import (
    NOW,
    RISK_TOPICS,
    family,
    group_by,
    hash_id,
    listed,
    slug_id,
)


class _CrawlGraph:
    def __init__(self):
        self.schemata, self.topics, self.links = (defaultdict(set) for _ in range(3))

    def thing(self, dataset, entity_id, schema, topic=None):
        if entity_id and schema in family("Thing"):
            self.schemata[dataset, entity_id].add(schema)
            self.topics[dataset, entity_id] |= {topic} & RISK_TOPICS

    def link(self, dataset, source, target):
        self.links[dataset, source].add(target or None)


def _lists(t, graph):
    sanctions = {row[0]: row for row in lists.build_sanctions(t)}
    for r in lists._get_valid_rows(t):
        *_, start, _, status = sanctions[r.row_id]
        is_active = status != "inactive" and (start or "") <= NOW
        graph.thing(r.dataset, r.subject, r.schema, is_active and "sanction")
    for address_id, *_, datasets in lists.build_addresses(t):
        for dataset in datasets:
            graph.thing(dataset, address_id, "Address")
    for dataset, _, source, target, _ in lists.build_relationships(t):
        graph.link(dataset, source, target)
    dataset_by_term = {term.term_id: term.dataset for term in t.office_terms}
    for term_id, person_id, position_id, *_ in lists.ingest_office_terms(t):
        graph.thing(dataset_by_term[term_id], person_id, "Person", "role.pep")
        graph.thing(dataset_by_term[term_id], position_id, "Position")
        graph.link(dataset_by_term[term_id], person_id, position_id)


def _sanctions_files(t, graph):
    dataset = "xt_sanctions_xml"
    for entity_id, schema, prop, value in files.ingest_sanctions_xml(t):
        graph.thing(dataset, entity_id, schema, prop == "topics" and value)
    for dataset, entity_id, schema, prop, value in files.ingest_notices_and_sheets(t):
        graph.thing(dataset, entity_id, schema, prop == "topics" and value)
    dataset = "xx_linked_xml"
    urls = {file.file_id: file.url for file in t.source_files}
    for file_id, party_id, schema, *_ in files.ingest_linked_sanctions_xml(t):
        graph.thing(
            dataset, hash_id(dataset, urls[file_id], party_id), schema, "sanction"
        )
    dataset = "xu_targets_xml"
    for _, _, target_id, *_, is_listed in files.listing_state(t):
        graph.thing(
            dataset, slug_id(dataset, target_id), "Person", is_listed and "sanction"
        )


def _feeds(t, graph):
    dataset = "zz_instrument_feed"
    for security_id, *_, issuer_ids in files.ingest_instrument_feed(t):
        graph.thing(dataset, security_id, "Security")
        for issuer_id in issuer_ids:
            graph.thing(dataset, issuer_id, "Organization")
    dataset = "zz_ownership_feed"
    for record in (
        record for file in t.files(dataset) for record in files._json_objects(file)
    ):
        statement_id, statement_type, person_type = (
            files._get_text_at_path(record, name)
            for name in ("statementID", "statementType", "personType")
        )
        if statement_type == "entityStatement":
            graph.thing(dataset, slug_id(dataset, statement_id), "LegalEntity")
        if (statement_type, person_type) == ("personStatement", "knownPerson"):
            graph.thing(dataset, slug_id(dataset, statement_id), "Person")
    for facts in group_by(
        files.ingest_ownership_feed(t), lambda fact: fact[0]
    ).values():
        for owner, asset in product(facts, facts):
            if (owner[2], asset[2]) == ("owner", "asset"):
                graph.link(dataset, owner[3], asset[3])


def _registers(t, graph):
    dataset = "xv_company_dump"
    for company_no, *_ in files.ingest_company_dump(t):
        graph.thing(dataset, slug_id(dataset, company_no), "Company")
    for file in t.files(dataset):
        for record in (
            files._json_objects(file) if file.url.endswith("control.jsonl") else ()
        ):
            company_no, controller_id, kind = (
                files._get_text_at_path(record, name)
                for name in ("company_number", "data.id", "data.kind")
            )
            schema = {"individual": "Person", "corporate": "Company"}.get(kind)
            if company_no and controller_id and schema:
                graph.thing(
                    dataset, hash_id(dataset, company_no, controller_id), schema
                )
                graph.link(
                    dataset,
                    hash_id(dataset, company_no, controller_id),
                    slug_id(dataset, company_no),
                )
    dataset = "xw_register_dump"
    for table, entity_id, _, source, target, *_ in files.export_register_tables(t):
        graph.thing(
            dataset,
            entity_id,
            {"legalentities": "Company", "persons": "Person"}.get(table),
        )
        graph.link(dataset, source, target)
    for company_id, _, links in files.folded_archives(t):
        graph.thing(dataset, company_id, "Company")
        for _, link, *_ in links:
            person_id = (
                f"inn-{link.inn}"
                if link.inn
                else hash_id(dataset, company_id, link.id[1])
            )
            graph.thing(dataset, person_id, "Person")
            graph.link(dataset, person_id, company_id)


def crawl_all_sources(t):
    graph = _CrawlGraph()
    for crawl in (_lists, _sanctions_files, _feeds, _registers):
        crawl(t, graph)
    for node, schemata in graph.schemata.items():
        for schema in schemata:
            yield *node, schema, listed(graph.topics[node]), listed(graph.links[node])
