"""Reference implementations of the list row, office term and review jobs."""

import unicodedata
from collections import Counter
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal
from itertools import groupby
from urllib.parse import unquote

import regex

from tests.plain.base import (
    EDGES,
    NOW,
    UNDIRECTED_SCHEMATA,
    cell,
    family,
    group_by,
    hash_id,
    iso,
    listed,
    sha1,
    similarity,
    slugify,
    slug_id,
    smallest,
    squash,
    words,
)

WALLET_PATTERNS = """ETH 0x[a-fA-F0-9]{40}
BTC bc1[a-zA-HJ-NP-Z0-9]{25,39}|[13][a-km-zA-HJ-NP-Z1-9]{25,39}
DASH X[1-9A-HJ-NP-Za-km-z]{33}
XMR 4[0-9AB][1-9A-HJ-NP-Za-km-z]{93}
XRP r[0-9a-zA-Z]{24,34}
LTC ltc1[a-zA-HJ-NP-Z0-9]{25,39}|[LM3][a-km-zA-HJ-NP-Z1-9]{25,39}
BCH bitcoincash:q[a-z0-9]{41}
DOGE D[5-9A-HJ-NP-U][1-9A-HJ-NP-Za-km-z]{32}
TRON T[1-9A-HJ-NP-Za-km-z]{33}"""
NAME_SUFFIXES = """LLC;L.L.C;Inc;Incorporated;USA Inc;Ltd;LP;L.P;S.A;Jr;Sr;II;III;IV;A/K/A;N/K/A;N.K.A;\
F.K.A;formerly known as""".split(
    ";"
)
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def _rows(t):
    return t.raw("list_rows", "row_id")


def _get_valid_rows(t):
    for row in _rows(t):
        row.subject = slug_id(row.dataset, row.reference)
        row.schema = t.first("schema", row.entity_type, row.dataset)
        if row.subject and row.schema is not None:
            yield row


def crawl_list_statements(t):
    statements = set()
    for r in _get_valid_rows(t):
        parts = {
            "firstName": r.first_name,
            "middleName": r.middle_name,
            "lastName": r.last_name,
        }
        names = [("name", r.full_name or " ".join(filter(None, parts.values())))]
        names += [("alias", alias) for alias in (r.aliases or "").split(";")]
        names += parts.items() if r.schema == "Person" else []
        values = [("id", r.subject), ("notes", r.notes)]
        for prop, name in names:
            if regex.search(r"\p{L}", name or ""):
                values.append((prop, unicodedata.normalize("NFC", name)))
        for country in filter(
            cell, regex.split("[;/]", regex.sub(r"\(.*\)", "", r.country or ""))
        ):
            values += [
                ("country", code)
                for code in t.results("type.country", country, r.dataset)
            ]
        statements |= {
            (r.dataset, r.subject, r.schema, p, cell(v)) for p, v in values if cell(v)
        }
    return statements


def build_party_details(t):
    statements = set()
    for r in _get_valid_rows(t):
        values = [("id", r.subject)]
        for base_schema, prop in (
            ("Person", "birthDate"),
            ("Organization", "incorporationDate"),
        ):
            if r.schema in family(base_schema) and r.birth_date:
                values += [(prop, value) for value in _dates(t, r)]
        if r.schema in family("LegalEntity"):
            values += _contacts(r)
        if (iso(r.end_date) or NOW) >= NOW:
            if r.dataset in t.leaves("sanctions"):
                values.append(("topics", "sanction"))
            elif r.dataset in t.leaves("crime"):
                values.append(("topics", "crime"))
        statements |= {(r.dataset, r.subject, r.schema, *value) for value in values}
        for key, currency in _wallets(r).items():
            wallet_id = f"wallet-{sha1(key)}"
            props = {
                "id": wallet_id,
                "publicKey": key,
                "currency": currency,
                "holder": r.subject,
            }
            statements |= {
                (r.dataset, wallet_id, "CryptoWallet", *value)
                for value in props.items()
            }
    return statements


def build_sanctions(t):
    for r in _get_valid_rows(t):
        country = t.setting(r.dataset, "publisher_country")
        end = iso(r.end_date)
        yield (
            r.row_id,
            hash_id(r.dataset, "Sanction", r.subject, r.programme),
            r.subject,
            t.setting(r.dataset, "publisher"),
            None if country == "zz" else country,
            t.first("sanction.program", r.programme, r.dataset),
            iso(r.start_date),
            end,
            end and ("active" if end >= NOW else "inactive"),
        )


def build_identifications(t):
    documents = set()
    for r in _get_valid_rows(t):
        if r.doc_number and r.schema in family("LegalEntity"):
            is_passport = "passport" in (r.doc_type or "").lower()
            schema_and_prop = (
                ("Passport", "passportNumber")
                if is_passport
                else ("Identification", "idNumber")
            )
            key = (r.subject, r.doc_number, r.doc_type)
            documents.add((hash_id(r.dataset, *key), *key, *schema_and_prop))
    return documents


def build_addresses(t):
    rows = list(_get_valid_rows(t))
    for r in rows:
        is_po_box = regex.fullmatch(r"(?i)p\.?o\.? ?box [0-9-]+", r.postal_code or "")
        r.box, postal_code = (
            (r.postal_code, None) if is_po_box else (None, r.postal_code)
        )
        r.line = ", ".join(filter(None, [r.box, r.street, r.city, postal_code]))
        r.code = t.first("type.country", r.country, r.dataset)
    by_address = group_by(
        (r for r in rows if slugify(r.line)), lambda r: (r.code or "") + slugify(r.line)
    )
    for key, group in by_address.items():
        yield (
            f"addr-{sha1(key)}",
            *(
                smallest(getattr(r, name) for r in group)
                for name in ("line", "code", "box")
            ),
            len({r.subject for r in group}),
            listed(r.dataset for r in group),
        )


def build_relationships(t):
    rows = list(_get_valid_rows(t))
    subjects = {(r.dataset, r.subject) for r in rows}
    persons = {(r.dataset, r.subject) for r in rows if r.schema == "Person"}
    edges = {}
    for r in rows:
        schema = t.first("relation", r.rel_type, r.dataset)
        endpoints = [r.subject, slug_id(r.dataset, r.rel_other)]
        if schema in EDGES and (r.dataset, endpoints[1]) in subjects:
            are_persons = [(r.dataset, endpoint) in persons for endpoint in endpoints]
            if schema in ("Ownership", "Directorship") and are_persons == [False, True]:
                endpoints.reverse()
            if schema in UNDIRECTED_SCHEMATA:
                endpoints.sort()
            edges.setdefault((r.dataset, schema, *endpoints), []).append(r.rel_type)
    return [(*edge, listed(labels)) for edge, labels in edges.items()]


def ingest_enforcement_articles(t):
    recent_rows = [
        r
        for r in _get_valid_rows(t)
        if r.article_url and (iso(r.article_date) or "") > "2020-07-02"
    ]
    for (dataset, url), rows in group_by(
        recent_rows, lambda r: (r.dataset, r.article_url)
    ).items():
        article_id = hash_id(dataset, "Article", url)
        published = min(r.article_date for r in rows)
        for party_id in {r.subject for r in rows}:
            yield party_id, article_id, hash_id(
                dataset, "Documentation", party_id, article_id
            ), url, published


def group_contiguous_rows(t):
    for file_key, rows in group_by(
        _rows(t), lambda r: (r.dataset, r.file_name)
    ).items():
        rows = [r for r in rows if regex.match("[0-9]", r.reference or "")]
        rows.sort(key=lambda r: (r.row_no, r.row_id))
        occurrences = Counter()
        for ref_no, group in groupby(
            rows, lambda r: int(regex.match("[0-9]+", r.reference)[0])
        ):
            group = list(group)
            occurrences[ref_no] += 1
            group_key = (
                str(ref_no)
                if occurrences[ref_no] == 1
                else f"{ref_no}-{occurrences[ref_no]}"
            )
            names = listed(r.full_name for r in group)
            yield *file_key, group_key, group[0].row_no, group[-1].row_no, len(
                group
            ), names


def audit_unmapped_columns(t):
    entries = [
        (r.dataset, cell(entry.heading), r.row_id, r.file_name, cell(entry.cell))
        for r in t.list_rows
        for entry in r.extra_cells or ()
        if entry
        and cell(entry.cell)
        and cell(entry.heading) not in (None, "last_update")
    ]
    for column_key, group in group_by(entries, lambda entry: entry[:2]).items():
        _, _, row_ids, file_names, values = zip(*group)
        yield *column_key, len(set(row_ids)), len(set(file_names)), min(values)


DOTTED_DATE_PATTERN = r"(?<d>[0-9]{1,2})\.(?<m>[0-9]{1,2})\.(?<y>[0-9]{4})"
DAY_FIRST_PATTERNS = (
    DOTTED_DATE_PATTERN,
    r"(?<d>[0-9]{1,2})/(?<m>[0-9]{1,2})/(?<y>[0-9]{4})",
)
MONTH_FIRST_PATTERNS = (r"(?<m>[0-9]{1,2})/(?<d>[0-9]{1,2})/(?<y>[0-9]{4})",)


def _dates(t, r, patterns=DAY_FIRST_PATTERNS, year_fallback=True):
    def format_iso_date(year, *parts):
        return iso("-".join([year, *(part.zfill(2) for part in parts if part)]))

    text, candidates = r.birth_date, []
    if match := regex.fullmatch(
        r"([0-9]{4})(?:-([0-9]{1,2}))?(?:-([0-9]{1,2}))?", text
    ):
        candidates.append(format_iso_date(*match.groups()))
    for pattern in patterns:
        if match := regex.fullmatch(pattern, text):
            candidates.append(format_iso_date(*match.group("y", "m", "d")))
    if match := regex.fullmatch(
        rf"(?:([0-9]{{1,2}})\.? )?({WORD_PATTERN}) ([0-9]{{4}})", text
    ):
        month = t.first("month", match[2], r.dataset)
        candidates.append(month and format_iso_date(match[3], month, match[1]))
    if regex.fullmatch("[0-9]+", text) and 4000 <= int(text) <= 100000:
        candidates.append(str(date(1899, 12, 30) + timedelta(int(text))))
    years = [
        w
        for w in words(text)
        if regex.fullmatch("[0-9]{4}", w) and 1800 <= int(w) <= 2100
    ]
    return list(filter(None, candidates))[:1] or listed(years if year_fallback else ())


def normalize_dates(t):
    return [(r.row_id, _dates(t, r)) for r in _rows(t) if r.birth_date]


def apply_source_settings(t):
    overrides = {
        "xn_exclusions": (MONTH_FIRST_PATTERNS, "qaa"),
        "xo_designations": ((DOTTED_DATE_PATTERN,), "qab"),
    }
    originals = {}
    for r in _get_valid_rows(t):
        patterns, lang = overrides.get(r.dataset, (DAY_FIRST_PATTERNS, None))
        middle_prop = "fatherName" if r.dataset == "xo_designations" else "middleName"
        parts = {
            "firstName": r.first_name,
            middle_prop: r.middle_name,
            "lastName": r.last_name,
        }
        names = [("name", r.full_name or " ".join(filter(None, parts.values())))]
        names += [("alias", cell(alias)) for alias in (r.aliases or "").split(";")]
        names += parts.items() if r.schema == "Person" else []
        notes = regex.sub(r"(?i)\(eth or other\)\.", " ", r.notes or "")
        values = [("id", r.subject, None), ("notes", notes, None)]
        for prop, name in names:
            if regex.search(r"\p{L}", name or ""):
                values.append((prop, unicodedata.normalize("NFC", name), name))
        for country in map(
            cell, regex.split("[;/]", regex.sub(r"\(.*\)", "", r.country or ""))
        ):
            codes = t.results("type.country", country, r.dataset) if country else ()
            values += [("country", code, country) for code in codes]
        if r.schema == "Person" and r.birth_date:
            values += [
                ("birthDate", parsed, r.birth_date)
                for parsed in _dates(t, r, patterns, False)
            ]
        for prop, value, original in values:
            if cell(value):
                key = r.dataset, r.subject, r.schema, prop, cell(value), lang
                keep_original = prop == "birthDate" or original != cell(value)
                originals.setdefault(key, []).append(
                    original if keep_original else None
                )
    return [(*key, smallest(raw_values)) for key, raw_values in originals.items()]


def normalize_numbers(t):
    for r in (r for r in _rows(t) if r.amount):
        decimal_sep, thousands_sep = (
            ",." if t.setting(r.dataset, "decimal_mark") == "," else ".,"
        )
        pattern = rf"(-?[0-9]+(?:[{thousands_sep}][0-9]+)*(?:[{decimal_sep}][0-9]+)?)(?: ?(\p{{L}}+))?"
        if not (match := regex.fullmatch(pattern, r.amount)):
            yield r.row_id, None, None
            continue
        value = Decimal(match[1].replace(thousands_sep, "").replace(decimal_sep, "."))
        rounded = value.quantize(Decimal("0.01"), ROUND_HALF_UP, Context(prec=200))
        number = int(value) if value == int(value) else rounded or abs(rounded)
        yield r.row_id, str(number), match[2] and (
            t.first("unit", match[2], r.dataset) or match[2]
        )


def _contacts(r):
    contacts = set()
    for email in regex.split("[/,]", r.emails or ""):
        if not regex.search("%(?![0-9a-fA-F]{2})", email) and "\ufffd" not in unquote(
            email
        ):
            email = unquote(email)
        contacts.add(("email", squash(email).rstrip(".")))
    for phone in regex.split(r"[,/]|\([1-8]\)", r.phones or ""):
        contacts.add(
            ("phone", squash(regex.sub("(?i)extension|ext|ex|fax|tel|:|-", "", phone)))
        )
    return [(kind, contact) for kind, contact in contacts if contact]


def normalize_contacts(t):
    return [(r.row_id, *contact) for r in _rows(t) for contact in _contacts(r)]


def _wallets(r):
    return {
        wallet: currency
        for currency, pattern in map(str.split, WALLET_PATTERNS.splitlines())
        for wallet in regex.findall(pattern, r.notes or "")
    }


def extract_wallets(t):
    return [(r.row_id, *wallet) for r in _rows(t) for wallet in _wallets(r).items()]


def split_party_names(t):
    for r in (r for r in _rows(t) if r.parties):
        text = regex.sub(
            r"(?i),(?= \L<ends>\b)", "", r.parties, ends=NAME_SUFFIXES
        ).removesuffix(",")
        is_ambiguous = "and" in words(text) or regex.search(
            rf"[&+]|^{WORD_PATTERN}, {WORD_PATTERN}$", text
        )
        names = [text] if is_ambiguous else text.split(",")
        is_unresolved = False
        if is_ambiguous and ("," in text or " and " in text):
            rule = t.rule("comma_names", text, r.dataset)
            names, is_unresolved = (rule.results, False) if rule else ([text], True)
        for party_no, party in enumerate(filter(None, map(cell, names)), 1):
            yield r.row_id, party_no, party, is_unresolved


def _terms(t):
    terms = t.raw("office_terms", "term_id")
    for r in terms:
        fallback_id = hash_id(r.dataset, r.position_name, r.country)
        r.post = r.position_name and (r.position_qid or fallback_id)
    return terms


def _get_curated_positions(t):
    rows = sorted(
        (p for p in t.positions if not p.deleted_at), key=lambda p: -p.position_row
    )
    return {p.entity_id: p for p in rows}


def _status(t, r, topics, start, end):
    birth_date = iso(r.birth_date)
    death_date = iso(r.death_date)
    dissolution_date = iso(r.position_dissolved)
    cutoff = (
        "2005-07-06"
        if topics & {"gov.national", "gov.igo", "role.diplo"}
        else "2020-07-02"
    )
    if topics >= {"gov.national", "gov.head"}:
        cutoff = "1975-07-14"
    if (death_date and death_date < "2020-07-02") or (
        birth_date and birth_date < "1915-07-29"
    ):
        return None
    if not (birth_date or death_date or start or end or r.no_end_means_current):
        return None
    if end and end < NOW:
        return None if end < cutoff else "ended"
    if end:
        return (
            "unknown"
            if (t.setting(r.dataset, "coverage_end") or NOW) < NOW
            else "current"
        )
    if dissolution_date and dissolution_date < NOW:
        return "ended" if dissolution_date > cutoff else None
    if start and start < "1985-07-11":
        return None
    return "current" if r.no_end_means_current else "unknown"


def ingest_office_terms(t):
    curated = _get_curated_positions(t)
    for r in _terms(t):
        position = curated.get(r.post)
        person_id = slug_id(r.dataset, r.person_key)
        start = iso(r.start_date) or iso(r.period_start)
        end = iso(r.end_date) or iso(r.period_end)
        status = _status(
            t,
            r,
            set(position.topics if position else r.position_topics or ()),
            start,
            end,
        )
        if person_id and r.post and status and (position is None or position.is_pep):
            yield r.term_id, person_id, r.post, start, end, status


def upsert_positions(t):
    positions = {
        position_id: (
            p.caption,
            listed(p.countries),
            listed(p.topics),
            p.is_pep,
            "kept",
        )
        for position_id, p in _get_curated_positions(t).items()
    }
    incoming = {r.post: r for r in sorted(_terms(t), key=lambda r: r.term_id) if r.post}
    for position_id, r in incoming.items():
        new_values = (r.position_name, listed([r.country]))
        if position_id not in positions:
            positions[position_id] = (
                *new_values,
                listed(r.position_topics),
                True,
                "inserted",
            )
        elif positions[position_id][:2] != new_values:
            positions[position_id] = (
                *new_values,
                *positions[position_id][2:4],
                "updated",
            )
    return [(position_id, *row) for position_id, row in positions.items()]


def term_bounds(t):
    periods = {}
    for key, rows in group_by(_terms(t), lambda r: (r.dataset, r.period_no)).items():
        dates = listed(
            d for r in rows for d in r.sitting_dates or () if len(iso(d) or "") == 10
        )
        if dates and key[1] is not None:
            periods[key] = dates, len(listed(r.person_key for r in rows))
    for (dataset, period_no), (dates, member_count) in periods.items():
        is_current = period_no == max(n for name, n in periods if name == dataset)
        yield dataset, period_no, dates[0], None if is_current else dates[-1], len(
            dates
        ), member_count


def union_preferred_source(t):
    preferred_keys = set(
        listed(r.person_key for r in _terms(t) if r.dataset == "xr_declarations")
    )
    for r in _terms(t):
        is_fallback = r.dataset == "xr_directory" and r.person_key not in preferred_keys
        if r.dataset == "xr_declarations" or is_fallback:
            yield r.term_id, r.dataset, r.person_key, r.person_name, r.position_name


def name_mismatches(t):
    for r in _terms(t):
        names = [" ".join(words(name)) for name in (r.person_name, r.declared_name)]
        if all(names) and similarity(*names) < 0.7:
            decision = t.first(
                "name.pair", f"{r.person_name}|{r.declared_name}", r.dataset
            )
            outcomes = {
                "allow": ("replaced", r.declared_name),
                "deny": ("dropped", None),
            }
            yield r.term_id, similarity(*names), *outcomes.get(
                decision, ("warned", r.person_name)
            )


def reconcile_reviews(t):
    reviews = {}
    entries = {e.log_id: e for e in t.review_log if slugify(e.key_text)}.values()
    for e in sorted(entries, key=lambda e: (e.logged_at, e.log_id)):
        key = slugify(e.key_text)
        key = (e.dataset, key if len(key) <= 255 else f"{key[:80]}-{sha1(key)[:10]}")
        old = reviews.get(key)
        if e.log_kind == "accepted" and old:
            old["accepted"] = True
        if e.log_kind != "extracted":
            continue
        new = {
            "revision": old["revision"] + 1 if old else 1,
            "accepted": False,
            "version": 1 if e.crawler_version is None else e.crawler_version,
            "source": e.source_value,
            "names": listed(e.extraction),
        }
        if (
            not old
            or new["version"] > old["version"]
            or (
                slugify(new["source"]) != slugify(old["source"])
                and new["names"] != old["names"]
            )
        ):
            reviews[key] = new
        elif not old["accepted"]:
            old["names"] = new["names"]
        reviews[key]["seen"] = e.logged_at
    return [(*key, *review.values()) for key, review in reviews.items()]


def pending_reviews(t):
    for dataset, reviews in group_by(
        reconcile_reviews(t), lambda review: review[0]
    ).items():
        last_run_at = max(review[-1] for review in reviews)
        accepted = [review[3] for review in reviews if review[-1] == last_run_at]
        yield dataset, last_run_at, len(accepted), accepted.count(False), not all(
            accepted
        )
