"""Reference implementations of the source file and company register jobs."""

import csv
import html
import io
import json
import zipfile
from datetime import timedelta
from itertools import pairwise, product, zip_longest
from types import SimpleNamespace
from xml.etree import ElementTree

import regex

from tests.plain.base import (
    cell,
    parse_iso_date,
    max_or_none,
    group_by,
    hash_id,
    iso,
    listed,
    nulls_last,
    sha1,
    slug_id,
    smallest,
    squash,
    words,
)
from tests.plain.statements import is_isin

ONE_DAY = timedelta(1)


def _parse_xml(content):
    try:
        root = ElementTree.fromstring(content or "")
    except ElementTree.ParseError:
        return ElementTree.Element("broken")
    for element in root.iter():
        element.tag = element.tag.rpartition("}")[2]
        element.attrib = {
            k.rpartition("}")[2]: cell(v) for k, v in element.attrib.items()
        }
    return root


def _read_zipped_elements(file, tag):
    try:
        archive = zipfile.ZipFile(io.BytesIO(file.zip_bytes or b""))
    except zipfile.BadZipFile:
        return []
    members = [name for name in archive.namelist() if name.lower().endswith(".xml")]
    return [
        element
        for name in members
        for element in _parse_xml(archive.read(name)).iter(tag)
    ]


def _json_objects(file):
    for line in (file.body or "").split("\n"):
        try:
            record = json.loads(line)
        except ValueError:
            continue
        if isinstance(record, dict):
            yield record


def _at(record, path):
    """Return all non-null values at a dotted JSON path, flattening lists at each level."""
    nodes = [record]
    for name in path.split("."):
        nodes = [node.get(name) for node in nodes if isinstance(node, dict)]
        nodes = [
            entry
            for node in nodes
            for entry in (node if isinstance(node, list) else [node])
        ]
    return [value for value in nodes if value is not None]


def _get_text_at_path(record, path):
    return next((cell(str(value)) for value in _at(record, path)), None)


def _parse_csv(file):
    return [
        list(map(cell, row))
        for row in csv.reader(io.StringIO(file.body or "", newline=""))
    ]


def _facts(entity_id, schema, pairs):
    return {
        (entity_id, schema, prop, cell(v))
        for prop, v in pairs
        if entity_id and prop and cell(v)
    }


def ingest_ownership_feed(t):
    dataset, facts = "zz_ownership_feed", set()

    def make_id(text):
        return slug_id(dataset, text)

    def parse_date(text):
        return iso(cell(text))

    mappings = {
        "personStatement": [
            ("name", "names.fullName", str),
            ("birthDate", "birthDate", parse_date),
            ("nationality", "nationalities.code", str.lower),
        ],
        "entityStatement": [
            ("name", "name", str),
            ("alias", "alternateNames", str),
            ("incorporationDate", "foundingDate", parse_date),
            ("jurisdiction", "incorporatedInJurisdiction.code", str.lower),
        ],
        "ownershipOrControlStatement": [
            ("owner", "interestedParty.describedByPersonStatement", make_id),
            ("owner", "interestedParty.describedByEntityStatement", make_id),
            ("asset", "subject.describedByEntityStatement", make_id),
            ("role", "interests.type", str),
            ("startDate", "interests.startDate", parse_date),
            ("endDate", "interests.endDate", parse_date),
        ],
    }
    schemata = dict(zip(mappings, ["Person", "LegalEntity", "Ownership"]))
    for record in (
        record for file in t.files(dataset) for record in _json_objects(file)
    ):
        kind = _get_text_at_path(record, "statementType")
        if (
            kind == "personStatement"
            and _get_text_at_path(record, "personType") != "knownPerson"
        ):
            continue
        pairs = [
            (p, convert(v))
            for p, path, convert in mappings.get(kind, ())
            for v in _at(record, path)
        ]
        for entry in _at(record, "identifiers") if kind == "entityStatement" else ():
            pairs.append(
                (
                    t.first("scheme", entry.get("schemeName"), dataset),
                    _get_text_at_path(entry, "id"),
                )
            )
        facts |= _facts(
            make_id(_get_text_at_path(record, "statementID")), schemata.get(kind), pairs
        )
    return facts


def ingest_sanctions_xml(t):
    dataset, facts = "xt_sanctions_xml", set()
    for entry in (
        e
        for file in t.files(dataset)
        for e in _parse_xml(file.body).iter("sanctionEntity")
    ):
        fallback = entry.get("logicalId") and "logical " + entry.get("logicalId")
        party_id = slug_id(dataset, entry.get("referenceNumber")) or slug_id(
            dataset, fallback
        )
        code = next((kind.get("code") for kind in entry.findall("subjectType")), None)
        schema = t.first("schema", code, dataset)
        if not (party_id and schema):
            continue
        pairs = [("topics", "sanction")]
        for alias in entry.findall("nameAlias"):
            is_low_quality = "low quality" in squash(alias.findtext("remark")).lower()
            prop = (
                "weakAlias"
                if is_low_quality or alias.get("strong") != "true"
                else "name"
            )
            pairs.append((prop, alias.get("wholeName")))
        pairs += [
            ("idNumber", doc.get("number")) for doc in entry.findall("identification")
        ]
        for country in entry.findall("citizenship"):
            codes = t.results("type.country", country.get("country"), dataset)
            pairs += [("nationality", code) for code in codes]
        for address in entry.findall("address"):
            pairs.append(
                (
                    "address",
                    ", ".join(filter(None, map(address.get, ["street", "city"]))),
                )
            )
        facts |= _facts(party_id, schema, pairs)
        for regulation in entry.findall("regulation"):
            url = cell(regulation.findtext("publicationUrl"))
            start = smallest(
                [entry.get("designationDate"), regulation.get("entryIntoForceDate")]
            )
            props = dict(
                entity=party_id,
                program=regulation.get("programme"),
                sourceUrl=url,
                startDate=start,
            )
            facts |= _facts(
                hash_id(dataset, "Sanction", party_id, url), "Sanction", props.items()
            )
    return facts


def ingest_linked_sanctions_xml(t):
    for file in t.files("xx_linked_xml"):
        root = _parse_xml(file.body)
        codes = reversed(root.findall("codes/code"))
        labels = {code.get("id"): cell(code.text) for code in codes if code.get("id")}
        parties = {
            party.get("id"): party for party in reversed(root.findall("parties/party"))
        }
        for party_id, party in parties.items():
            label = labels.get(party.get("type"))
            if not (party_id and label and t.first("schema", label, file.dataset)):
                continue
            documents = [
                (labels.get(document.get("type")), cell(document.text))
                for document in root.findall("documents/document")
                if document.get("party") == party_id
            ]
            entries = [
                entry
                for entry in root.findall("entries/entry")
                if entry.get("party") == party_id
            ]
            yield (
                file.file_id,
                party_id,
                t.first("schema", label, file.dataset),
                listed(cell(name.text) for name in party.findall("name")),
                listed(number for kind, number in documents if kind == "Passport"),
                listed(
                    number
                    for kind, number in documents
                    if kind not in ("Passport", None)
                ),
                listed(labels.get(entry.get("programme")) for entry in entries),
                smallest(entry.get("date") for entry in entries),
            )


def _targets(t):
    for file in t.files("xu_targets_xml"):
        for target_no, target in enumerate(_parse_xml(file.body).iter("target"), 1):
            yield file.file_id, target_no, target


def expand_name_variants(t):
    variants = set()
    for target, name in (
        (x, name) for _, _, x in _targets(t) for name in x.findall("name")
    ):
        spellings = {}
        for piece in name.findall("piece"):
            for part in piece:
                if regex.fullmatch("[+-]?[0-9]+", piece.get("order") or "") and cell(
                    part.text
                ):
                    locale = (part.get("lang") or "", part.get("script") or "")
                    values = spellings.setdefault(
                        int(piece.get("order")), {}
                    ).setdefault(locale, [])
                    values.append(cell(part.text))
        for locale in {
            locale for by_locale in spellings.values() for locale in by_locale
        }:
            choices = (
                spellings[n].get(locale) or spellings[n].get(("", ""))
                for n in sorted(spellings)
            )
            for combination in product(*filter(None, choices)):
                prop = "alias" if locale[0] else "name"
                variants.add((target.get("id"), *locale, " ".join(combination), prop))
    return [row for row in variants if row[0]]


def collapse_date_ranges(t):
    def get_common_prefix(a, b):
        lengths = [
            n
            for n in (10, 7, 4)
            if a and b and min(len(a), len(b)) >= n and a[:n] == b[:n]
        ]
        return a[: lengths[0]] if lengths else None

    for file_id, target_no, target in _targets(t):
        for period in target.findall("period")[:1]:
            start = get_common_prefix(period.get("startFrom"), period.get("startTo"))
            end = get_common_prefix(period.get("endFrom"), period.get("endTo"))
            if start and (start[4:], end) == ("-01-01", start[:4] + "-12-31"):
                start = end = start[:4]
            yield file_id, target_no, start, end


def listing_state(t):
    for file_id, target_no, target in _targets(t):
        events = [
            (
                entry.get("effective"),
                entry.get("type") == "de-listed",
                entry.get("published"),
            )
            for entry in target.findall("modification")
        ]
        latest_event = max(
            (e for e in events if e[0]), key=lambda e: e[0], default=(None, False)
        )
        yield (
            file_id,
            target_no,
            target.get("id"),
            listed(
                effective for effective, is_delisting, _ in events if not is_delisting
            ),
            listed(effective for effective, is_delisting, _ in events if is_delisting),
            smallest(event[2] for event in events),
            max_or_none(event[2] for event in events),
            not latest_event[1],
        )


def ingest_target_logs(t):
    dataset, facts = "xu_targets_xml", set()
    periods = {row[:2]: row[2:] for row in collapse_date_ranges(t)}
    for target_id, _, _, name, prop in expand_name_variants(t):
        facts |= _facts(slug_id(dataset, target_id), "Person", [(prop, name)])
    for *join_key, target_id, starts, ends, published, _, is_listed in listing_state(t):
        if party_id := slug_id(dataset, target_id):
            facts |= _facts(party_id, "Person", [("topics", is_listed * "sanction")])
            facts |= _facts(
                party_id,
                "Person",
                product(["birthDate"], periods.get(tuple(join_key), ())),
            )
            sanction_id = hash_id(dataset, "Sanction", party_id)
            pairs = [("entity", party_id), ("listingDate", published)]
            pairs += [*product(["startDate"], starts), *product(["endDate"], ends)]
            facts |= _facts(sanction_id, "Sanction", pairs)
    return facts


def ingest_instrument_feed(t):
    files_by_date = group_by(
        t.files("zz_instrument_feed"),
        lambda f: "".join(regex.findall(r"_(20\d{6})_", f.url)[:1]),
    )
    latest_files = files_by_date[max(filter(None, files_by_date), default=None)]
    records = [
        record
        for file in latest_files
        for record in _read_zipped_elements(file, "RefData")
    ]
    by_isin = group_by(
        records, lambda r: squash(r.findtext("FinInstrmGnlAttrbts/Id")).upper()
    )
    for isin, group in by_isin.items():
        names, currencies, issuers = (
            listed(cell(record.findtext(path)) for record in group)
            for path in (
                "FinInstrmGnlAttrbts/FullNm",
                "FinInstrmGnlAttrbts/NtnlCcy",
                "Issr",
            )
        )
        if is_isin(isin):
            country = (
                None if isin[:2] in "XS XD XC XF CS QS".split() else isin[:2].lower()
            )
            yield f"isin-{isin}", country, names, currencies, [
                f"lei-{lei}" for lei in issuers
            ]


def ingest_company_dump(t):
    def read_table(suffix):
        for header, *rows in (
            _parse_csv(f) or [[]] for f in files if f.url.endswith(suffix)
        ):
            yield from (
                dict(zip(header, row)) for row in rows if len(row) == len(header)
            )

    def parse_incorporation_date(row):
        match = regex.fullmatch(
            r"(\d\d)/(\d\d)/(\d{4})", row.get("IncorporationDate") or ""
        )
        return match and parse_iso_date("-".join(reversed(match.groups())))

    files = t.files("xv_company_dump")
    companies = group_by(
        read_table("companies.csv"), lambda row: row.get("CompanyNumber")
    )
    isins_by_company = group_by(
        read_table("isins.csv"), lambda row: row.get("CompanyNumber")
    )
    records = (
        r for f in files if f.url.endswith("control.jsonl") for r in _json_objects(f)
    )
    kinds = ("individual", "corporate")
    valid_records = (
        r
        for r in records
        if _get_text_at_path(r, "data.id")
        and _get_text_at_path(r, "data.kind") in kinds
    )
    controllers_by_company = group_by(
        valid_records, lambda r: _get_text_at_path(r, "company_number")
    )
    for company_no in listed([*companies, *controllers_by_company]):
        rows, controllers = companies[company_no], controllers_by_company[company_no]
        isins = listed(row.get("ISIN") for row in isins_by_company[company_no])
        yield (
            company_no,
            not rows,
            listed(row.get("CompanyName") for row in rows),
            listed(row.get(f"PreviousName_{n}") for row in rows for n in (1, 2, 3)),
            listed(row.get("CompanyStatus") for row in rows),
            smallest(map(parse_incorporation_date, rows)),
            isins,
            bool(isins),
            len({_get_text_at_path(r, "data.id") for r in controllers}),
            listed(
                _get_text_at_path(r, "data.name")
                for r in controllers
                if not _get_text_at_path(r, "data.ceased_on")
            ),
        )


def sheet_records(t):
    for file in t.files("xz_sheets"):
        records = _parse_csv(file)
        raw_headers = (
            " ".join(filter(None, cells)) for cells in zip_longest(*records[1:3])
        )
        columns = [
            "_".join(words(t.first("header", text, file.dataset) or text))
            for text in raw_headers
        ]
        for row_no, record in enumerate(records[3:], 4):
            for col_no, (value, column) in enumerate(zip_longest(record, columns)):
                if value:
                    yield file.file_id, row_no, col_no, column or f"column_{col_no}", value


def _strip_html(markup):
    return html.unescape(regex.sub(r"(?s)<!--.*?-->|<[/!a-zA-Z][^>]*>?|<$", "", markup))


def _get_html_attribute(name, tag):
    match = regex.search(rf'\b{name}="([^"]*)"', tag)
    return match and html.unescape(match[1])


def html_table_records(t):
    def parse_cells(row):
        return regex.findall(r"(?s)<(t[dh])([^>]*)>(.*?)(?=</?t[dhr]|\Z)", row)

    for file in t.files("xy_notices"):
        table = (file.body or "").partition("<table")[2].partition("</table")[0]
        header, *rows = list(map(parse_cells, table.split("<tr>")[1:])) or [[]]
        columns = [
            "_".join(words(_strip_html(text))) for tag, _, text in header if tag == "th"
        ]
        rowspan_cells = {}
        for row_no, row in enumerate(rows, 1):
            for last_cell in row[len(columns) - 1 : len(columns)]:
                rowspan = _get_html_attribute("rowspan", last_cell[1]) or ""
                if last_cell[0] == "td" and rowspan.isdigit():
                    spanned_rows = range(
                        row_no + 1, min(row_no + int(rowspan), len(rows) + 1)
                    )
                    rowspan_cells.update(dict.fromkeys(spanned_rows, last_cell))
            if len(row) == len(columns) - 1 and row_no in rowspan_cells:
                row.append(rowspan_cells[row_no])
            for col_no, (_, _, text) in enumerate(
                row if len(row) == len(columns) else ()
            ):
                link = next(
                    (
                        _get_html_attribute("href", a)
                        for a in regex.findall(r"<a\b[^>]*>", text)
                    ),
                    None,
                )
                yield file.file_id, row_no, col_no, columns[col_no], cell(
                    _strip_html(text)
                ), link


def ingest_notices_and_sheets(t):
    statements = set()
    for dataset, cells in (
        ("xy_notices", html_table_records(t)),
        ("xz_sheets", sheet_records(t)),
    ):
        for row_cells in group_by(cells, lambda cell_record: cell_record[:2]).values():
            row = {column: text for _, _, _, column, text, *_ in sorted(row_cells)}
            if dataset == "xy_notices":
                name = row.get("name_of_party")
                schema = "LegalEntity"
                party_props = [("topics", "reg.warn")]
                sanction_props = {
                    "startDate": iso(row.get("date")),
                    "provisions": row.get("action_taken"),
                }
            else:
                name = row.get("name_of_supplier")
                schema = "Company"
                country = row.get("country")
                codes = t.results("type.country", country, dataset) if country else ()
                party_props = [("topics", "debarment"), *product(["country"], codes)]
                sanction_props = {"startDate": iso(row.get("excluded_since"))}
            if name:
                party_id = sanction_props["entity"] = hash_id(dataset, name)
                facts = _facts(party_id, schema, [("name", name), *party_props])
                facts |= _facts(
                    hash_id(dataset, "Sanction", party_id),
                    "Sanction",
                    sanction_props.items(),
                )
                statements |= {(dataset, *fact) for fact in facts}
    return statements


def page_text_and_links(t):
    for page in t.pages:
        parts = regex.split(
            r"(?s)<(?:script|style)[^>]*>(.*?)</(?:script|style)>", page.html or ""
        )
        text = "".join(
            part if i % 2 else _strip_html(part) for i, part in enumerate(parts)
        )
        markup = regex.sub(r"(?s)<!--.*?-->", "", "".join(parts[::2]))
        anchors = regex.findall(r"(?s)(<a [^>]*href[^>]*>)(.*?)(?=</?a\b|\Z)", markup)
        links = {
            "_".join(words(_strip_html(label))): _get_html_attribute("href", a)
            for a, label in anchors
        }
        yield page.page_id, squash(text), listed(
            f"{k}={href}" for k, href in links.items() if k
        )


def changed_pages(t):
    def normalize_text(body):
        stripped = regex.sub(
            r"<[^>]*(>|\Z)", "", regex.sub(r"(?s)<!--.*?-->", "", body)
        )
        return squash(stripped).replace(" ", "").lower()

    fetches = (
        f for f in t.source_files if f.dataset == "xy_notices" and f.body is not None
    )
    for url, versions in group_by(fetches, lambda f: f.url).items():
        for old, new in pairwise(
            sorted(versions, key=lambda f: (f.fetched_at, f.file_id))
        ):
            if old.body != new.body:
                yield (
                    new.file_id,
                    url,
                    old.file_id,
                    sha1(new.body),
                    normalize_text(old.body) != normalize_text(new.body),
                )


def _merge_snapshots(records):
    """Yield each company's ID, deduplicated snapshots and (kind, link, end, last seen) tuples."""
    for company_id, company_records in group_by(
        records, lambda r: r.company_id
    ).items():
        snapshots = [
            min(
                group,
                key=lambda r: nulls_last(
                    r.legal_entity.incorporation_date, r.record_id
                ),
            )
            for _, group in sorted(
                group_by(company_records, lambda r: r.seen_date).items()
            )
        ]
        links = {}
        for snapshot, next_snapshot in zip_longest(snapshots, snapshots[1:]):
            for kind in ("ownership", "directorship"):
                for link in reversed(getattr(snapshot, f"{kind}s") or []):
                    end = next_snapshot and next_snapshot.seen_date
                    if next_snapshot and kind == "directorship":
                        successors = (
                            d
                            for d in next_snapshot.directorships or ()
                            if _is_same_role(d, link)
                        )
                        end = (
                            next(
                                (successor.start_date for successor in successors), None
                            )
                            or end
                        )
                    end = link.end_date or (end and end - ONE_DAY)
                    if link.id is not None:
                        links[kind, link.id] = kind, link, end, snapshot.seen_date
        yield company_id, snapshots, list(links.values())


def _is_same_role(a, b):
    return a.role_name == b.role_name


def _get_link_detail(kind, link):
    return link.shares_count if kind == "ownership" else link.role_name


def fold_register_snapshots(t):
    for company_id, snapshots, links in _merge_snapshots(t.register_records):
        entity = snapshots[-1].legal_entity
        last_seen = snapshots[-1].seen_date
        active_period = entity.incorporation_date, entity.dissolution_date
        yield company_id, "company", company_id, entity.name, *active_period, last_seen
        for kind, link, end, last_seen in links:
            yield company_id, kind, link.id, _get_link_detail(
                kind, link
            ), link.start_date, end, last_seen


def stream_register_updates(t):
    for company_id, snapshots, links in _merge_snapshots(t.register_records):
        yield (
            company_id,
            snapshots[-1].legal_entity.name,
            snapshots[-1].seen_date,
            len(snapshots),
            listed(link.id for _, link, end, _ in links if not end),
            listed(link.id for _, link, end, _ in links if end),
            max_or_none(end for _, _, end, _ in links),
        )


def _get_party_id(link):
    parties = filter(None, [link.person, getattr(link, "company", None)])
    return next((party.id for party in parties if party.id is not None), None)


def export_register_tables(t):
    rows = []
    for company_id, snapshots, links in _merge_snapshots(t.register_records):
        entity = snapshots[-1].legal_entity
        successions = snapshots[-1].successions or []
        for address in entity.addresses or [None]:
            rows.append(
                ("legalentities", company_id, entity.name, None, None, address, None)
            )
        for s in successions:
            rows.append(
                (
                    "successions",
                    s.id,
                    None,
                    s.predecessor_id,
                    s.successor_id,
                    None,
                    None,
                )
            )
        for kind, link, end, _ in links:
            rows.append(
                (
                    f"{kind}s",
                    link.id,
                    None,
                    _get_party_id(link),
                    company_id,
                    _get_link_detail(kind, link),
                    end,
                )
            )
            for country in link.person.countries or [None] if link.person else ():
                rows.append(
                    (
                        "persons",
                        link.person.id,
                        link.person.name,
                        None,
                        None,
                        country,
                        None,
                    )
                )
        for link in [
            *successions,
            *(link for kind, link, *_ in links if kind == "ownership"),
        ]:
            if link.company:
                rows.append(
                    ("legalentities", link.company.id, link.company.name, *[None] * 4)
                )
    return [tuple(value or None for value in row) for row in rows]


def folded_archives(t):
    def parse_links(company, tag, attribute):
        links = []
        for element in company.findall(tag):
            party = element.get("inn") or element.get("name")
            detail = element.get(attribute) or ""
            dates = {
                "start_date": parse_iso_date(element.get("start")),
                "end_date": None,
            }
            fields = {"role_name": detail, "inn": element.get("inn"), **dates}
            links.append(SimpleNamespace(id=party and (tag, party, detail), **fields))
        return links

    records = []
    for file in t.files("xw_register_dump"):
        date_match = regex.search(r"/(\d\d)\.(\d\d)\.(\d{4})(?:_FULL)?/", file.url)
        snapshot_date = date_match and parse_iso_date(
            "-".join(reversed(date_match.groups()))
        )
        for company in _read_zipped_elements(file, "Company") if snapshot_date else ():
            ids = [
                f"{scheme}-{company.get(scheme)}"
                for scheme in ("inn", "ogrn")
                if company.get(scheme)
            ]
            if ids:
                record = SimpleNamespace(
                    record_id=len(records),
                    company_id=ids[0],
                    seen_date=snapshot_date,
                    legal_entity=SimpleNamespace(
                        incorporation_date=parse_iso_date(company.get("incorporated"))
                    ),
                    ownerships=parse_links(company, "Owner", "shares"),
                    directorships=parse_links(company, "Director", "role"),
                )
                records.append(record)
    return _merge_snapshots(records)


def register_archives_to_tables(t):
    for company_id, _, links in folded_archives(t):
        for _, link, end, _ in links:
            yield company_id, *link.id, link.start_date, end
