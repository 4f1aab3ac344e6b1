"""Small fuzzed input tables of edge cases: nulls, blanks, duplicates, conflicts, cycles, bad files.

All values are synthetic, including the account numbers, wallet addresses and deliberately
malformed strings. They are drawn from small value pools so that collisions are frequent.
"""

import io
import json
import random
import zipfile
from datetime import date, datetime
from xml.sax.saxutils import escape, quoteattr

from tests.helpers import JUNE, catalogued
from tests.plain.base import EDGES

NAMES = [
    *(
        f"{given} {family}"
        for given in ("Dara", "Kraso", "Milo")
        for family in ("Velkran", "Orrin")
    ),
    "DARA VELKRAN",
    "Velkran, Dara",
    "Dara Velkram",
    " Milo\u00a0 Orrin\n",
    "Dara",
    "DARA",
    "Rene\u0301 Kral",
    "René Kral",
    "Straße Ltd",
    "ΟΔΟΣ Kra",
    "𝒜nna Kra",
    "Дара Велкран",
    'Kra "Holding"; Ltd',
    "???",
    "",
    " ",
    "unknown",
    "aka Dara",
    "Mayor of the Town",
    "Kra " * 70,
]
DATES = [
    "1970",
    "1970-03",
    "1970-03-04",
    "1970-04-03",
    "1970-02-30",
    "1970-03-04T10:00:00",
    "1900",
    "2010-05-06",
    "2020-07-02",
    "2020-07-03",
    "2025",
    "2025-07-01",
    "2030-01",
    "0000-00-00",
    "soon",
]
CODES = [
    "XAZZ3CODKP17",
    "xazz 3codkp17",
    "XAZZ3CODKP18",
    "ZZZZ00ZZZZZN1GCNS165",
    "IMO 1234567",
    "--",
    "1234568",
    "0017390415",
    "006344046068",
    "9903173617271",
    "XA58 0000 0000 0000 1",
    "ß1",
]
TOPICS = (
    ["sanction"] * 3
    + ["role.pep"] * 3
    + ["sanction.linked", "role.rca", "corp.public", ""]
)
POSITION_TOPICS = [
    "gov.national",
    "gov.head",
    "gov.state",
    "gov.muni",
    "gov.igo",
    "role.diplo",
    None,
]
VALUES_BY_TYPE = {
    "name": (["name", "name", "alias", "weakAlias", "previousName"], NAMES),
    "country": (
        ["country", "country", "nationality", "flag"],
        ["xa", "xa", "xb", "XA", "xq", "?"],
    ),
    "date": (["birthDate", "birthDate", "deathDate"], DATES),
    "identifier": (
        "isin isinCode leiCode iban imoNumber innCode ogrnCode programId uniqueEntityId".split(),
        CODES,
    ),
    "phone": (["phone"], ["+999100", "+999200", "Ext 5"]),
    "email": (
        ["email"],
        ["A@B.example", "a@b", "@b.example", "a@@b.example", "a b@c.example"],
    ),
    "gender": (["gender"], ["male", "female", "FEMALE", "m"]),
    "address": (
        ["address", "full"],
        ["1 Harbour Quay", "1 HARBOUR QUAY,", "no fixed address", ""],
    ),
    "topic": (["topics"], TOPICS),
    "text": (
        ["notes"],
        ['a "quoted",\nnote ', "x" * 300, "line\r\nbreak", "#1\\", "\rx", "\\N"],
    ),
    "string": (
        ["firstName", "position", "modifiedAt", "mmsi"],
        ["Dara", "DARA", " a;b "],
    ),
}
THING_SCHEMATA = (
    ["Person"] * 5
    + ["Company"] * 4
    + ["Position"] * 2
    + ["Security", "Vessel", "Address"]
)
PARENT_SCHEMATA = {
    "Person": ["LegalEntity"],
    "Company": ["Organization", "Asset"],
    "Vessel": ["Vehicle"],
}
SOURCES = [
    "xa_sanctions",
    "xb_sanctions",
    "xh_sanctions",
    "xa_companies",
    "xi_wanted",
    "xp_house",
]
HUB_ID = "hub"


class FuzzRandom(random.Random):
    def maybe(self, *options):
        return self.choice([None, *options])

    def some(self, options, max_count=3):
        return self.choices(options, k=self.randint(0, max_count))

    def several(self, factory, max_count=3):
        return [factory() for _ in range(self.randint(0, max_count))]

    def with_repeats(self, rows):
        rows = rows + self.sample(rows, len(rows) // 10)
        self.shuffle(rows)
        return rows


def odd_tables(seed):
    rng = FuzzRandom(seed)
    schema_by_id = {
        f"Q{n}" if n % 9 == 0 else f"é{n}" if n % 7 == 0 else f"e{n}": None
        for n in range(110)
    }
    schema_by_id = {key: rng.choice(THING_SCHEMATA) for key in schema_by_id} | {
        HUB_ID: "Company"
    }
    return {
        "datasets": _datasets(),
        "lookup_rules": _rules(),
        "statements": _statements(rng, schema_by_id),
        "judgements": _judgements(rng, schema_by_id),
        "entity_releases": _releases(rng, schema_by_id),
        "positions": _positions(rng, schema_by_id),
        "list_rows": _list_rows(rng),
        "office_terms": _office_terms(rng),
        "review_log": review_log(rng, 250),
        "graph_claims": _claims(rng),
        "register_records": _random_register_records(rng),
        "source_files": _files(rng),
        "pages": _pages(),
    }


def _datasets():
    def make_assertions(*entries):
        fields = ("bound", "metric", "subject", "prop", "threshold")
        return [entry and dict(zip(fields, entry)) for entry in entries]

    non_fatal_assertions = make_assertions(
        ("min", "schema_entities", "Person", None, 1),
        ("max", "countries", None, None, 1),
        ("min", "country_entities", "xa", None, 1),
        ("max", "entities_with_prop", "Ownership", "owner", 99),
        ("max", "schema_entities", "Airplane", None, 5),
        ("max", "made_up", None, None, 5),
        (None, "things", "ignored", None, 1),
        None,
    )
    return [
        catalogued(
            "main", ["sanctions", "peps", "crime", "main", "absent", None, "ext_only"]
        ),
        catalogued(
            "sanctions", ["regional", "xa_sanctions", "xt_sanctions_xml", "xo list"]
        ),
        catalogued(
            "regional", ["sanctions", "xa_sanctions", "xb_sanctions", "xh_sanctions"]
        ),
        catalogued("peps", ["xp_house"]),
        catalogued("crime", ["xi_wanted", "xl_watchlist"]),
        catalogued("registers", ["xa_companies", "xv_company_dump"]),
        catalogued("nothing", []),
        catalogued("xa_sanctions", assertions=non_fatal_assertions, title='List; "A"'),
        catalogued(
            "xb_sanctions",
            assertions=make_assertions(("min", "schema_entities", None, None, 0)),
        ),
        catalogued("xh_sanctions", is_disabled=True),
        catalogued(
            "xl_watchlist", publisher="Office", publisher_country="xl", decimal_mark=","
        ),
        catalogued("xo list", publisher="Council", publisher_country="zz"),
        catalogued("xp_house", coverage_end="2023"),
        *map(catalogued, ["xa_companies", "xi_wanted", "ext_only", "xt_sanctions_xml"]),
        *map(catalogued, ["xv_company_dump", "xa_debarred", "xa_investment_ban"]),
    ]


def _rules():
    rules = [
        ("schema", "contains", "person", ["Person"]),
        ("schema", "regex", "^firm( |$)", ["Company"]),
        ("schema", "regex", "(broken", ["Airplane"]),
        ("schema", "match", "ship", ["Vessel", "Vehicle"]),
        ("schema", "match", "legal person", ["Organization"], "xl_watchlist"),
        ("schema", "match", "nothing", []),
        ("schema", "regex", None, ["LegalEntity"]),
        ("schema", "guess", "ship", ["Airplane"]),
        ("type.country", "contains", "pin", ["xb"]),
        ("type.country", "match", "pinelia", ["xa"]),
        ("type.country", "match", "both", ["xa", None, " xb "]),
        ("type.country", "match", "?", []),
        ("type.name", "match", "unknown", []),
        ("type.name", "regex", "^aka ", [None], None, "weakAlias"),
        ("type.name", "match", None, ["Blank"]),
        ("type.date", "regex", "^0+-0+-0+$", [], "xa_sanctions"),
        ("type.gender", "match", "m", ["male"]),
        ("type.gender", "match", "m", ["never wins"]),
        ("type.address", "match", "no fixed address", ["Not known"], None, "notes"),
        ("relation", "match", "owner of", ["Ownership"]),
        ("relation", "match", "relative of", ["Family"]),
        ("relation", "match", "member of", ["Membership"]),
        ("relation", "match", "same as", []),
        ("sanction.program", "contains", "besor", ["ZZ-BESOR"]),
        ("month", "match", "märz", ["03"]),
        ("month", "match", "may", ["5"]),
        ("unit", "match", "tons", ["t"]),
        ("comma_names", "match", "a, b and c lp, d", ["A, B and C LP", " ", "D"]),
        ("scheme", "match", "trade register", ["registrationNumber"]),
        ("scheme", "match", "counter", []),
        ("header", "match", "land", ["Country code"]),
        ("name.pair", "contains", "dara|", ["allow"]),
        ("name.pair", "contains", "|milo", ["deny"]),
        ("territory", "match", "land:xa", ["xa"]),
        ("territory", "match", "land:xb", ["xb", "xq"]),
        ("territory", "match", "land:old1", ["xahh"]),
        ("territory", "match", "place1", []),
        ("position.topics", "match", "class:0", ["role.pep", "gov.muni", "gov.head"]),
        ("position.topics", "match", "class:1", ["gov.state"]),
        ("position.topics", "match", "class:2", ["gov.national", None]),
        ("position.topics", "match", "class:3", ["gov.igo"]),
    ]
    columns = (
        "lookup_name",
        "match_kind",
        "match_text",
        "results",
        "dataset",
        "new_prop",
    )
    rows = [{"lowercase": True, **dict(zip(columns, rule))} for rule in rules]
    rows.append(
        {**rows[3], "match_text": "SHIP", "results": ["Airplane"], "lowercase": False}
    )
    return [
        {"rule_id": -rule_id if rule_id == len(rows) else rule_id, **row}
        for rule_id, row in enumerate(rows, 1)
    ]


def _facts(dice, schema, schema_by_id):
    """Return random (prop, type, value) tuples for an entity of the given schema."""
    ref_ids = [*dice.sample(sorted(schema_by_id), 4), HUB_ID, "gone"]
    if schema in EDGES:
        source, target = EDGES[schema]
        source_ids = (
            [key for key in schema_by_id if schema_by_id[key] == "Person"][:12]
            if source != "owner"
            else ref_ids
        )
        position_ids = [key for key in schema_by_id if schema_by_id[key] == "Position"][
            :3
        ]
        facts = [(source, "entity", dice.choice(source_ids))]
        facts += [
            (
                target,
                "entity",
                dice.choice(position_ids if target == "post" else ref_ids),
            )
        ]
        extras = [
            (source, "entity", ref_ids[0]),
            (target, "entity", ref_ids[1]),
            ("endDate", "date", "2021"),
        ]
        extras += [
            ("endDate", "date", "2022"),
            ("role", "string", "x"),
            ("percentage", "string", "5"),
        ]
        extras += [("status", "string", status) for status in ("current", "ended")]
        return facts + dice.some(extras, 2) + dice.some([("startDate", "date", "2019")])
    if schema == "Sanction":
        props = [
            "program",
            "reason",
            "authority",
            "startDate",
            "endDate",
            "listingDate",
            "programId",
        ]
        details = [(prop, "string", dice.choice(DATES)) for prop in dice.some(props, 5)]
        return [
            ("entity", "entity", key) for key in ref_ids[: dice.randint(1, 3)]
        ] + details
    if schema in ("Passport", "Identification"):
        number = ("number", "identifier", dice.choice(CODES))
        return [("holder", "entity", ref_ids[0]), number, ("country", "country", "xe")]
    prop_types = [
        "name",
        "country",
        *dice.some([*VALUES_BY_TYPE, "name", "date", "topic", "topic"], 8),
    ]
    facts = [
        (
            dice.choice(VALUES_BY_TYPE[prop_type][0]),
            prop_type,
            dice.choice(VALUES_BY_TYPE[prop_type][1]),
        )
        for prop_type in prop_types
    ]
    links = [
        (prop, "entity", dice.choice(ref_ids))
        for prop in dice.some(["issuer", "addressEntity"], 1)
    ]
    return facts + links + [("isin", "identifier", "XA1")] * (schema == "Security")


def _others(dice, count):
    schemata = [
        *EDGES,
        *["Ownership", "Sanction"] * 5,
        *["Occupancy"] * 4,
        "Family",
        "Passport",
    ]
    return {f"r{n}": dice.choice([*schemata, "Identification"]) for n in range(count)}


def _statements(dice, schema_by_id):
    rows = []

    def add_entity(dataset, entity_id, schema, facts, external=False):
        for day in {"xa_companies": [30], "xa_sanctions": [9, 16, 23, 30]}.get(
            dataset, [22, 29]
        ):
            if dice.random() < 0.06:
                continue
            for prop, prop_type, value in [("id", "id", entity_id), *facts]:
                row = {
                    "statement_id": f"{dataset[1]}{entity_id}{prop}{value[:9].lower()}",
                    "entity_id": entity_id,
                    "schema_name": schema,
                    "prop": prop,
                    "prop_type": prop_type,
                    "prop_value": value,
                    "original_value": dice.maybe("", " as written "),
                    "lang": dice.maybe("qaa"),
                    "is_external": external or dice.random() < 0.02,
                    "dataset": dataset,
                    "run_at": JUNE[day],
                }
                rows.extend([row] * (dice.random() < 0.97))

    for entity_id, schema in schema_by_id.items():
        for dataset in dice.sample(
            [*SOURCES, "xa_companies", "uncatalogued"], dice.randint(1, 3)
        ):
            declared_schema = dice.choice(
                [schema] * 4 + PARENT_SCHEMATA.get(schema, [])
            )
            declared_schema = "Airplane" if dice.random() < 0.02 else declared_schema
            add_entity(
                dataset,
                entity_id,
                declared_schema,
                _facts(dice, schema, schema_by_id),
                dice.random() < 0.05,
            )
    for entity_id, schema in _others(dice, 170).items():
        facts = _facts(dice, schema, schema_by_id)
        add_entity(dice.choice([*SOURCES, "xa_companies"]), entity_id, schema, facts)
        if schema in EDGES and dice.random() < 0.4:
            end_date_facts = dice.some([("endDate", "date", "2023")], 1)
            add_entity(
                dice.choice(SOURCES),
                f"{entity_id}-again",
                schema,
                facts + end_date_facts,
            )
    add_entity("xa_companies", "chain0", "Company", [("topics", "topic", "sanction")])
    for n in range(9):
        ownership_facts = [
            ("owner", "entity", f"chain{n}"),
            ("asset", "entity", f"chain{n % 8 + 1}"),
        ]
        add_entity(
            "xa_companies",
            f"chain{n + 1}",
            "Company",
            [("uniqueEntityId", "identifier", f"U{n % 3}")],
        )
        add_entity("xa_companies", f"owns{n}", "Ownership", ownership_facts)
    add_entity(
        "xa_companies",
        "own",
        "Ownership",
        [("owner", "entity", HUB_ID), ("asset", "entity", HUB_ID)],
    )
    add_entity(
        "xa_companies", HUB_ID, "Company", [("name", "name", "Hub Nominees")] * 200
    )
    add_entity("ext_only", "e1", "Thing", [], external=True)
    return dice.with_repeats(rows)


def _judgements(dice, schema_by_id):
    rows = []
    for index in range(150):
        left_id = dice.choice(sorted(schema_by_id))
        same_schema_ids = [
            key for key in schema_by_id if schema_by_id[key] == schema_by_id[left_id]
        ]
        right_id = dice.choice(
            same_schema_ids
            if dice.random() < 0.9
            else [None, left_id, "gone", "e1", "r1"]
        )
        verdict = dice.choice(
            ["positive"] * 3 + ["negative", "no_judgement"] * 3 + ["unsure"]
        )
        rows.append(
            {
                "judgement_id": index * 7 % 151,
                "left_id": left_id,
                "right_id": right_id,
                "verdict": verdict,
                "score": dice.maybe(0.5, 0.9, 1.0, 1.5),
                "decided_by": "analyst",
                "created_at": dice.maybe(JUNE[1], JUNE[2], JUNE[23], JUNE[28]),
                "deleted_at": dice.choice([None] * 9 + [JUNE[23], JUNE[29]]),
            }
        )
    return rows


def _releases(dice, schema_by_id):
    rows = []
    schemata = (
        schema_by_id
        | _others(dice, 150)
        | {"ü" * 128: "Airplane", "x" * 255: "PublicBody"}
    )
    datasets = [
        *SOURCES,
        *["xa_sanctions"] * 4,
        "xa_debarred",
        "xa_investment_ban",
        "other",
        None,
    ]
    for entity_id, schema in schemata.items():
        props = [
            {"prop": p, "vals": [v, *dice.some([v, None], 1)]}
            for p, _, v in _facts(dice, schema, schema_by_id)
        ]
        props += dice.some(
            [None, {"prop": None, "vals": ["x"]}, {"prop": "name", "vals": None}], 1
        )
        referents = dice.some(
            [*dice.sample(sorted(schema_by_id), 3), None, entity_id], 2
        )
        for day in (28, 29, 30):
            changed_props = [
                {"prop": prop, "vals": [str(day)]} for prop in ("modifiedAt", "notes")
            ]
            row = {
                "entity_id": entity_id,
                "release_date": date(2025, 6, day),
                "schema_name": schema,
                "caption": dice.choice(NAMES),
                "props": dice.sample(props, len(props)) + dice.some(changed_props, 1),
                "datasets": dice.some(datasets, 4),
                "referents": referents,
                "first_seen": dice.maybe(
                    datetime(2022, 1, 1), JUNE[1].replace(microsecond=7)
                ),
                "last_seen": JUNE[day],
                "last_change": dice.maybe(JUNE[2], JUNE[3]),
            }
            rows.extend([row] * (dice.random() < 0.88))
    return rows


def _positions(dice, schema_by_id):
    position_ids = [key for key in schema_by_id if schema_by_id[key] == "Position"][
        :4
    ] + ["Q1", "Q2", "Q3"]
    return [
        {
            "position_row": 30 - index,
            "entity_id": dice.choice(position_ids),
            "caption": dice.choice(["Mayor", "mayor"]),
            "countries": dice.some(["xa", None], 2),
            "is_pep": dice.maybe(True, True, True, False),
            "topics": dice.some(POSITION_TOPICS),
            "dataset": "xp_house",
            "created_at": JUNE[1],
            "deleted_at": dice.choice([None, None, JUNE[2]]),
        }
        for index in range(16)
    ]


def _list_rows(dice):
    values_by_column = {
        "reference": [
            "1",
            "1a",
            " 01",
            "2",
            "2 b",
            "3",
            "000",
            "x9",
            "--",
            *map(str, range(4, 12)),
        ],
        "entity_type": [
            "Person",
            " legal  person",
            "firm",
            "firms",
            "Ship",
            "SHIP",
            "nothing",
            " ",
        ],
        "full_name": NAMES,
        "first_name": ["Dara", "-"],
        "middle_name": ["E\u0301."],
        "last_name": ["Orrin", " "],
        "aliases": ["Dara; ;12;Milo  O;not KRASO  Velkran, Milo Orrins", ";"],
        "parties": [
            "A B, Ltd., C D, inc,",
            "Orrin, Milo",
            "A, B and C, LP, D",
            "A and B",
            "A AND B",
            "A & B",
            "A + B, C",
            "A, Incas,, B",
            "Band, Sand, Jr",
            ",",
            "X, IIIé, Y",
        ],
        "birth_date": [
            *DATES,
            "2. März 2023",
            "May 1990",
            "31 may 1990",
            "Foo 1990",
            "4.3.1970",
            "4/3.1970",
            "1970-3-4",
            "31.02.1970",
            "44876",
            "3999",
            "4000",
            "100001",
            "1799 or 1801, 2100",
        ],
        "country": ["Pinelia", "Alpine (a) x (b); both", "Nowhere/PINELIA;", "?", "()"],
        "street": ["1 Harbour Quay", "1 HARBOUR quay.", "-"],
        "city": ["Kil"],
        "postal_code": ["123", "P.O. Box 1-2", "pobox 7", "PO Box x"],
        "doc_type": ["Diplomatic PASSPORT", "card"],
        "doc_number": [" A  1", "B2"],
        "emails": ["a%40b.example./ c+d@e.example..,", "a%4@b,%C3%A9%20x,%FF", "."],
        "phones": ["(1) Tel: 1-2 EXTENSION 3 (2) fax 4/(9) 5", "extel, -", "t-el"],
        "amount": [
            "1,000",
            "1.000,5 tons",
            "-0.001",
            "-0",
            "007.00t",
            "6.999",
            "0.125 KG",
            "1,,0",
            "5.",
            "-9.995",
            "9" * 45 + ".995",
            "1 0",
            "12 m2",
            "0,005",
        ],
        "programme": ["Under BESOR", "besor", "Other"],
        "start_date": DATES,
        "end_date": DATES,
        "rel_type": [
            "Owner of",
            "owner  of",
            "relative of",
            "member of",
            "same as",
            "friend",
        ],
        "rel_other": ["1", "2 B", "3", "4", "5", "99"],
        "notes": [
            "pay 0x" + "a1" * 21,
            "3" + "Ab" * 15 + " r" + "1x" * 20,
            "T" + "z" * 33,
            "none",
        ],
        "article_url": ["https://a.example/1", "https://a.example/2 "],
        "article_date": DATES,
    }
    extra_cells = [
        None,
        *(
            {"heading": h, "cell": c}
            for h in ("A", " A ", "last_update", None)
            for c in ("x ", "b", " ")
        ),
    ]
    rows = [
        {
            "row_id": row_id,
            "dataset": dice.choice(["xl_watchlist", "xo list", "uncatalogued"]),
            "file_name": dice.choice(["a.csv", " a.csv"]),
            "row_no": dice.randint(1, 40),
            "extra_cells": dice.maybe(dice.some(extra_cells)),
            **{
                column: dice.maybe(*options)
                for column, options in values_by_column.items()
            },
        }
        for row_id in range(400)
    ]
    return dice.with_repeats(rows)


def _office_terms(dice):
    values_by_column = {
        "person_key": ["P1", " P1", "p1", "?", *(f"P{n}" for n in range(2, 40))],
        "person_name": NAMES[:-1],
        "declared_name": NAMES[:-1],
        "position_qid": [None, "Q1", " Q2", "Q3", "Q4"],
        "position_name": ["Mayor", "Mayor ", "Envoy", " "],
        "country": ["xa", "xb"],
        "period_no": [2, 9, 18],
        "no_end_means_current": [True, False],
    }
    for column in (
        "start_date",
        "end_date",
        "period_start",
        "period_end",
        "position_dissolved",
    ):
        values_by_column[column] = DATES + [None] * 15
    for column in ("birth_date", "death_date"):
        values_by_column[column] = DATES + [None] * 60
    rows = [
        {
            "term_id": term_id,
            "dataset": dice.choice(["xp_house", "xr_declarations", "xr_directory"]),
            "position_topics": dice.maybe(
                dice.some(POSITION_TOPICS), ["gov.national", " gov.head"]
            ),
            "sitting_dates": dice.maybe(dice.some([*DATES, None, " 2011-01-01"])),
            **{
                column: dice.maybe(*options)
                for column, options in values_by_column.items()
            },
        }
        for term_id in range(300)
    ]
    return dice.with_repeats(rows)


def review_log(dice, count):
    keys = [
        "Case 1",
        "CASE-1!",
        "Case 1",
        "?",
        "long " * 60,
        *(f"case {n}" for n in range(2, 9)),
    ]
    rows = [
        {
            "log_id": log_id,
            "dataset": dice.choice(["xl_watchlist", "xo list"]),
            "key_text": dice.choice(keys),
            "logged_at": JUNE[dice.randint(1, 5)],
            "log_kind": dice.choice(["extracted"] * 4 + ["accepted"] * 2 + ["viewed"]),
            "crawler_version": dice.maybe(1, 1, 1, 1, 0, 2),
            "source_value": dice.maybe(
                "Dara & Milo", "dara milo", "Dara & Milo", "Other", "!"
            ),
            "extraction": dice.maybe(["a", "b"], ["b", "a", None, "a"], ["c"], []),
            "actor": "crawler",
        }
        for log_id in range(count)
    ]
    return dice.with_repeats(rows)


def _claims(dice):
    places = [f"place{n}" for n in range(45)]
    classes = [f"class:{n}" for n in range(9)]
    root_classes = ["class:human", "class:position"] * 4 + [
        "class:fictional",
        "class:ignored",
    ]
    parent_props = [
        "country",
        "citizenship",
        "jurisdiction",
        "capital_of",
        "located_in",
        "located_in",
        "directs",
    ]
    territories = ["land:xa", "land:xb", "land:old1", "dead end", None]
    claims = [("land:xa", "located_in", "land:xb")]
    for n, place in enumerate(places):
        nearby_places = places[n // 5 * 5 :][:6] * 2
        claims += [
            (place, prop, dice.choice(nearby_places + territories))
            for prop in dice.some(parent_props, 4)
        ]
    for class_id in classes:
        claims += [
            (class_id, "subclass_of", parent)
            for parent in dice.some(classes * 3 + root_classes, 2)
        ]
    for item in (f"item{n}" for n in range(120)):
        claims += [
            (item, "instance_of", class_id)
            for class_id in [*dice.some(classes, 2), dice.choice(root_classes)]
        ]
        claims += [
            (item, prop, dice.choice(places + territories * 5))
            for prop in dice.some(parent_props)
        ]
        claims += [(item, "label", name) for name in dice.some(["b", "a", None])]
        for prop in dice.some(
            ["birth_date", "birth_date", "death_date", "abolished"], 2
        ):
            claims.append((item, prop, dice.maybe(*DATES, "1915-07-29", "1990-12-26")))
    dice.shuffle(claims)
    columns = ("claim_id", "item_id", "prop", "claim_value", "ended_on")
    end_dates = [None] * 12 + ["2001"]
    return dice.with_repeats(
        [
            dict(zip(columns, (n, *c, dice.choice(end_dates))))
            for n, c in enumerate(claims)
        ]
    )


def _random_register_records(dice):
    seen_dates = [date(2024, month, 1) for month in (1, 3, 5, 7)]

    def make_person():
        countries = dice.maybe([], ["xa", "xa", None])
        return dice.maybe(
            {
                "id": dice.maybe("p1", "p2"),
                "name": dice.choice(NAMES),
                "countries": countries,
            }
        )

    def make_company():
        return dice.maybe({"id": "c1", "name": dice.maybe(*NAMES)})

    def make_relationship():
        return {
            "id": dice.maybe("l1", "l2", "l3", "l4"),
            "person": make_person(),
            "company": make_company(),
            "shares_count": dice.maybe("10", ""),
            "role_name": dice.maybe("Director", "Chair"),
            "predecessor_id": "c1",
            "successor_id": dice.maybe("c2"),
            "start_date": dice.maybe(date(2023, 2, 1), date(2024, 2, 15)),
            "end_date": dice.choice([None] * 4 + [date(2023, 12, 31)]),
        }

    rows = [
        {
            "record_id": record_id,
            "company_id": f"c{dice.randint(1, 25)}",
            "seen_date": dice.choice(seen_dates),
            "archive_name": "a.zip",
            "legal_entity": {
                "name": dice.maybe(*NAMES),
                "incorporation_date": dice.maybe(date(1990, 1, 1), date(2000, 1, 1)),
                "dissolution_date": dice.maybe(seen_dates[0]),
                "addresses": dice.maybe([], ["1 Quay,\n2nd floor", "", None]),
            },
            **{
                column: dice.maybe(*[dice.several(make_relationship)] * 3)
                for column in ("ownerships", "directorships", "successions")
            },
        }
        for record_id in range(90)
    ]
    return dice.with_repeats(rows)


def make_xml_element(tag, *children, **attributes):
    attributes_xml = "".join(
        f" {k}={quoteattr(v)}" for k, v in attributes.items() if v is not None
    )
    return f"<{tag}{attributes_xml}>{''.join(children)}</{tag}>"


def make_zip_archive(members):
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return content.getvalue()


def _random_xml_document(dice, records):
    text = make_xml_element("root", "<!-- export -->", *records, xmlns="urn:example")
    if dice.random() < 0.3:
        text = text.replace("<", "<n:").replace("<n:/", "</n:").replace("<n:!", "<!")
        text = text.replace("xmlns", "xmlns:n")
    return text


def _random_nested_entry(dice):
    def make_remark():
        return dice.choice(
            [
                "",
                make_xml_element("remark", "LOW  quality"),
                make_xml_element("remark", "fine"),
            ]
        )

    def make_regulation():
        url = dice.some(
            [make_xml_element("publicationUrl", " https://act.example/1?a&amp;b ")], 1
        )
        return make_xml_element(
            "regulation",
            *url,
            programme=dice.maybe("A", " "),
            entryIntoForceDate=dice.maybe(*DATES),
        )

    return make_xml_element(
        "sanctionEntity",
        *dice.some(
            [
                make_xml_element(
                    "subjectType", code=dice.maybe("person", "firm", "alien")
                )
            ],
            1,
        ),
        *dice.several(make_regulation),
        *dice.several(
            lambda: make_xml_element(
                "nameAlias",
                make_remark(),
                wholeName=dice.maybe(*NAMES),
                strong=dice.maybe("true", " true", "false"),
            )
        ),
        *dice.several(
            lambda: make_xml_element("identification", number=dice.maybe(*CODES))
        ),
        *dice.several(
            lambda: make_xml_element(
                "citizenship", country=dice.maybe("Both", "PINELIA", "x")
            )
        ),
        *dice.several(
            lambda: make_xml_element(
                "address", street=dice.maybe("1 Quay", ""), city=dice.maybe("Kil")
            )
        ),
        logicalId=dice.maybe("7", "8", " "),
        referenceNumber=dice.maybe("XT.1", "XT.2", "XT.3", "?"),
        designationDate=dice.maybe(*DATES),
    )


def _linked_sections(dice):
    labels = ["Person", "Firm", "Passport", "Tax<!-- x --> card", "BESOR", " ", "Alien"]
    codes = [
        make_xml_element("code", label, id=str(n % 6)) for n, label in enumerate(labels)
    ]

    def make_party_id():
        return dice.maybe(*"1234", " 1")

    def make_party():
        names = (make_xml_element("name", escape(name)) for name in dice.some(NAMES))
        return make_xml_element(
            "party", *names, id=make_party_id(), type=dice.maybe(*"0011459")
        )

    def make_document():
        return make_xml_element(
            "document",
            dice.choice([*CODES, ""]),
            party=make_party_id(),
            type=dice.maybe(*"22359"),
        )

    def make_entry():
        return make_xml_element(
            "entry",
            party=make_party_id(),
            programme=dice.maybe(*"49"),
            date=dice.maybe(*DATES),
        )

    sections = {
        "parties": make_party,
        "documents": make_document,
        "entries": make_entry,
    }
    return [
        make_xml_element("codes", *codes),
        *(make_xml_element(k, *dice.several(v, 12)) for k, v in sections.items()),
    ]


def _random_target(dice):
    def make_spelling():
        return make_xml_element(
            "spelling",
            dice.choice("xyz "),
            lang=dice.maybe("qaa"),
            script=dice.maybe("Cyrl"),
        )

    def make_name_part():
        value = dice.some([make_xml_element("value", dice.choice("ab "))], 1)
        return make_xml_element(
            "piece",
            *value,
            *dice.several(make_spelling),
            order=dice.maybe("1", "02", "2", "10", "1.5"),
        )

    def make_period():
        bounds = dice.choice(
            [
                ["1970-01-01"] * 2 + ["1970-12-31"] * 2,
                dice.choices([*DATES[:6], None], k=4),
            ]
        )
        return make_xml_element(
            "period", **dict(zip(["startFrom", "startTo", "endFrom", "endTo"], bounds))
        )

    def make_modification():
        dates = {
            name: dice.maybe("2020", "2021-01-01", " ")
            for name in ("effective", "published")
        }
        return make_xml_element(
            "modification",
            type=dice.maybe("listed", "de-listed", " de-listed"),
            **dates,
        )

    names = dice.several(
        lambda: make_xml_element("name", *dice.several(make_name_part, 4)), 2
    )
    return make_xml_element(
        "target",
        *names,
        *dice.several(make_period, 2),
        *dice.several(make_modification),
        id=dice.maybe(*"12345?"),
    )


def _random_instrument(dice):
    fields = {
        "Id": [*CODES[:3], "xazz3codkp17", "XS0000000009"],
        "FullNm": NAMES,
        "NtnlCcy": ["XAD", ""],
    }
    general_attributes = (
        make_xml_element(tag, escape(dice.choice(options)))
        for tag, options in fields.items()
    )
    issuer = dice.some([make_xml_element("Issr", dice.choice(["L1", " L2"]))], 1)
    return make_xml_element(
        "RefData", make_xml_element("FinInstrmGnlAttrbts", *general_attributes), *issuer
    )


def _random_archived_company(dice):
    def make_relationship(tag, **attributes):
        start = dice.maybe("2024-01-20", "2024-13-01", "2023")
        return make_xml_element(
            tag,
            inn=dice.maybe("1", " "),
            name=dice.maybe("Dara", "Дара"),
            start=start,
            **attributes,
        )

    return make_xml_element(
        "Company",
        *dice.several(lambda: make_relationship("Owner", shares=dice.maybe("10"))),
        *dice.several(lambda: make_relationship("Director", role=dice.maybe("Chair"))),
        inn=dice.maybe(*"1234"),
        ogrn=dice.maybe("9"),
        incorporated=dice.maybe("1990-01-01", "1980-01-01", "1970-02-30"),
    )


def _random_feed_record(dice):
    def make_party():
        return {
            f"describedBy{kind}Statement": dice.maybe("ST 1", "?")
            for kind in ("Person", "Entity")
        }

    def make_interest():
        return {
            "type": dice.maybe("shares"),
            "startDate": dice.maybe(*DATES),
            "endDate": " 2020 ",
        }

    return {
        "statementID": dice.maybe(*(f"ST {n}" for n in range(9)), "?", 12),
        "statementType": dice.maybe(
            "personStatement", "entityStatement", "ownershipOrControlStatement", "x"
        ),
        "personType": dice.maybe("knownPerson", "knownPerson", "anonymousPerson"),
        "names": dice.several(lambda: dice.maybe({"fullName": dice.choice(NAMES)})),
        "name": dice.maybe(*NAMES),
        "alternateNames": dice.maybe(dice.some([*NAMES, None])),
        "birthDate": dice.maybe(*DATES),
        "foundingDate": dice.maybe(*DATES),
        "nationalities": dice.maybe([{"code": "XA "}, {}]),
        "incorporatedInJurisdiction": dice.maybe({"code": "XB"}),
        "identifiers": [
            {"schemeName": name, "id": 7}
            for name in dice.some(["Trade Register", "Counter", "x"])
        ],
        "interestedParty": dice.maybe(make_party()),
        "subject": make_party(),
        "interests": dice.several(make_interest),
    }


def _random_control_record(dice):
    data = {
        "id": dice.maybe("a", "b", " a"),
        "kind": dice.maybe("individual", "corporate", "statement"),
        "name": dice.maybe(*NAMES),
        "ceased_on": dice.maybe("2020-01-01", " "),
    }
    return {
        "company_number": dice.maybe("01", "02", "1", "77"),
        "data": dice.maybe(data, data, data),
    }


def _json_lines(dice, factory):
    invalid_lines = [
        "",
        "[]",
        '[{"statementID": "in a list"}]',
        "null",
        "{'statementID': 'quotes'}",
        "{",
    ]
    return "\n".join(
        json.dumps(factory(dice)) if n % 5 else dice.choice(invalid_lines)
        for n in range(25)
    )


def _random_csv_text(dice, header, column_values):
    rows = [[dice.choice(options) for options in column_values] for _ in range(10)]
    rows = [dice.choice([row] * 6 + [row[:-1], [*row, "more"], []]) for row in rows]
    return header + dice.choice(["\n", "\r\n"]).join(["", *map(",".join, rows), ""])


def _random_notice(dice):
    cells = [
        "<td>a&nbsp;&amp; b</td>",
        "<td> ",
        '<td><a name="x">n</a><a href="/2">m</a></td>',
    ]
    cells += ['<td><b><a href="/1?a&amp;b">Dara</a></b><!-- x --></td>']
    last_column_cells = (
        [f'<td rowspan="{n}">span {n}</td>' for n in (2, 3, "many", 999999999)]
        + [""] * 5
        + cells
    )
    rows = [
        "<tr>"
        + "".join(
            map(
                dice.choice, [cells, cells * 3 + [""], last_column_cells, ["</tr>", ""]]
            )
        )
        for _ in range(12)
    ]
    header = '<table><tr><th>No.</th><th> Name of\n<i>party</i><th>?</th></tr><tr><td colspan="3">Part'
    return (
        f"<h1>Notices</h1>{header}{''.join(rows)}</table><table><tr><td>second</table>"
    )


def _files(dice):
    def make_xml(factory):
        return _random_xml_document(dice, [factory(dice) for _ in range(9)])

    def make_archive(factory):
        cp1251_xml = '<?xml version="1.0" encoding="windows-1251"?>' + make_xml(factory)
        members = {
            "a.xml": make_xml(factory),
            "B.XML": cp1251_xml.encode("cp1251", "xmlcharrefreplace"),
        }
        return make_zip_archive(
            {
                **members,
                "cut.xml": make_xml(factory)[:-3],
                "notes.txt": make_xml(factory),
            }
        )

    texts = ["Kra", '"Kra, ""Ltd"""', '"two\nlines"', " ", "", 'in"side', '"a"b']
    company_numbers = ["01", " 02", "03", ""]
    companies_header = (
        " CompanyName,CompanyNumber ,IncorporationDate,CompanyStatus, PreviousName_1"
    )
    incorporation_dates = [
        "01/02/1990",
        "31/02/1990",
        "1990",
        "05/06/1980",
        "01.01.1970",
        "",
    ]
    factories_by_dataset = {
        "zz_ownership_feed": {
            "{}.jsonl": lambda: _json_lines(dice, _random_feed_record)
        },
        "xt_sanctions_xml": {"{}.xml": lambda: make_xml(_random_nested_entry)},
        "xx_linked_xml": {
            "{}.xml": lambda: _random_xml_document(dice, _linked_sections(dice))
        },
        "xu_targets_xml": {"{}.xml": lambda: make_xml(_random_target)},
        "xy_notices": {"{}.html": lambda: _random_notice(dice)},
        "xz_sheets": {
            "{}.csv": lambda: _random_csv_text(
                dice, '"A\ntitle"\nNr.,Land,,?\n,,of it', [texts] * 4
            )
        },
        "xv_company_dump": {
            "{}/companies.csv": lambda: _random_csv_text(
                dice,
                companies_header,
                [texts, company_numbers, incorporation_dates, texts, texts],
            ),
            "{}/isins.csv": lambda: _random_csv_text(
                dice, "ISIN,CompanyNumber", [CODES, [*company_numbers, "77", "88"]]
            ),
            "{}/control.jsonl": lambda: _json_lines(dice, _random_control_record),
        },
        "zz_instrument_feed": {
            f"F_{day}_{{}}.zip": lambda: make_archive(_random_instrument)
            for day in ("20250621", "20250628", "99999999")
        },
        "xw_register_dump": {
            f"{day}/{{}}.zip": lambda: make_archive(_random_archived_company)
            for day in ("01.01.2024_FULL", "05.02.2024", "04.03.2024", "31.02.2024")
        },
    }
    fetches = []
    for dataset, factories_by_url in factories_by_dataset.items():
        for url, factory in factories_by_url.items():
            original = factory()
            corrupted = [
                None,
                original[: len(original) // 2],
                original + original[-9:],
                original[:0],
            ]
            for n, content in enumerate([factory(), factory(), factory(), *corrupted]):
                fetches += [(dataset, url.format(n), JUNE[2], content)]
            fetches += [
                (dataset, url.format(0), JUNE[1], factory()),
                (dataset, url.format(1), JUNE[2], factory()),
            ]
    for body in (
        "<p>A b</p>",
        "<p>A b</p>",
        None,
        "<i>a<!-- > x -->B</i",
        "<p>A c</p>",
    ):
        fetches.append(("xy_notices", "changing.html", JUNE[3], body))
    return [
        {
            "file_id": file_id,
            "dataset": dataset,
            "url": f"https://files.example/{url}",
            "fetched_at": fetched_at,
            "zip_bytes" if isinstance(content, bytes) else "body": content,
        }
        for file_id, (dataset, url, fetched_at, content) in enumerate(fetches)
    ]


def _pages():
    pages = [
        None,
        "",
        "<!DOCTYPE html><p>1 < 2 &amp;&nbsp;x<!-- <a href='/no'>no</a> --></p>y&copy;&#65;",
        '<script>if (a<b) "</p>&amp;"</script><style>p{}</style>text',
        '<a href="/1">Read <b>more</b></a><a href="/2?a&amp;b">READ more!</a><a href="/3">?</a>',
        '<a name="top">Top</a><a href="">Self</a><a href="/4">one<a href="/5">two</a><p class="cut',
    ]
    return [{"page_id": page_id, "html": html} for page_id, html in enumerate(pages)]
