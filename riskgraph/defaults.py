"""Default catalog entries used by jobs.

Deployments with a different catalog can edit these values or override them with job options.
"""

# Collections.
MAIN_COLLECTION = "main"
SANCTIONS_COLLECTION = "sanctions"
CRIME_COLLECTION = "crime"
PEPS_COLLECTION = "peps"
REGISTERS_COLLECTION = "registers"
MARKETS_COLLECTION = "markets"

# Datasets ingested from fetched files, by source format.
OWNERSHIP_FEED = "zz_ownership_feed"
INSTRUMENT_FEED = "zz_instrument_feed"
NESTED_XML_DATASET = "xt_sanctions_xml"
LINKED_XML_DATASET = "xx_linked_xml"
TARGETS_XML_DATASET = "xu_targets_xml"
COMPANY_DUMP = "xv_company_dump"
REGISTER_ARCHIVES = "xw_register_dump"
NOTICES_DATASET = "xy_notices"
SHEETS_DATASET = "xz_sheets"
COUNCIL_LIST = "zz_council_list"
COMPANY_EXTRACTS = "zz_extracts"
LEAKS_DATASET = "zz_leaks"
ORGANIZATION_REGISTRY = "zz_org_registry"

# Two sources covering the same office holders, the higher-quality one first.
DECLARATIONS_DATASET = "xr_declarations"
DIRECTORY_DATASET = "xr_directory"

# Derived datasets produced by the jobs.
PARSED_REGISTER = "company_register"
ENRICHMENT_DATASET = "ext_registers"
GRAPH_TOPICS = "graph_topics"
OWNERSHIP_TOPICS = "ownership_topics"
PEP_INFLUENCE = "pep_influence"

# Report scope and exclusions.
COUNTRIES = ("xa", "xb", "xe")
HOME_SANCTIONS_LIST = "xa_sanctions"
PEER_SANCTIONS_LIST = "xb_sanctions"
EXCLUDED_LISTS = ("xh_sanctions",)
DEBARMENT_LISTS = ("xa_debarred",)

# Datasets whose records are too sparse to use as training data for matching.
NOISY_DATASETS = ("xi_wanted",)

# Non-sanctions investment restriction lists, and context datasets that carry no risk signal.
INVESTMENT_BAN = "xa_investment_ban"
RESTRICTION_LISTS = (INVESTMENT_BAN, "xe_fund_exclusions")
CONTEXT_DATASETS = (INVESTMENT_BAN, "zz_securities")

# Boilerplate that carries no information in the notes of any list.
BOILERPLATE_PATTERNS = (r"(?i)\(ETH or other\)\.",)

# Parsing overrides for sources with non-standard formats.
SOURCE_SETTINGS = {
    "xn_exclusions": {"date_formats": ["%m/%d/%Y"], "lang": "qaa"},
    "xo_designations": {
        "date_formats": ["%d.%m.%Y"],
        "lang": "qab",
        "name_columns": {"patronymic": "middle_name", "middle_name": None},
    },
}

# Exports published for each collection. Collections that specify none use the defaults.
DEFAULT_EXPORTS = (
    "entities",
    "delta",
    "nested_targets",
    "targets_csv",
    "names",
    "linkage_records",
)
EXPORTS_BY_COLLECTION = {
    MAIN_COLLECTION: (*DEFAULT_EXPORTS, "statements", "securities"),
    MARKETS_COLLECTION: ("maritime",),
    REGISTERS_COLLECTION: ("statistics",),
    CRIME_COLLECTION: (),
}

# Timestamps for point-in-time rebuilds of a collection.
RESTORE_TIMESTAMPS = ("2025-06-23T02:15:00", "2025-06-27T00:00:00")

# Cluster map versions: three start-of-year snapshots, the current state, and the current state
# with one analyst's merges reverted.
CLUSTER_VERSIONS = (
    {"at": "2023-01-01T00:00:00"},
    {"at": "2024-01-01T00:00:00"},
    {"at": "2025-01-01T00:00:00"},
    {},
    {"without": ["analyst2"]},
)
