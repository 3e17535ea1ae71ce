"""Declared schemas of the outreach tables and the sync descriptors.

Keys are exact, case-sensitive strings (or the BIGINT draft id).  Parquet has
no primary keys, so the key rules are checked by ``operators.quality`` and kept
by the jobs that write.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

S, B, TS, L, I = T.StringType(), T.BooleanType(), T.TimestampNTZType(), T.LongType(), T.IntegerType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


# The fifteen enrichment fields, in stored order.
ENRICHMENT_FIELDS = [
    "summary", "product", "tags", "investors", "ideal_roles", "recent_news",
    "tone_advice", "alignment_reason", "suggested_opener", "funding_stage",
    "technologies_used", "website_url", "industry", "linkedin_company_url",
    "linkedin_search_links",
]
# Enrichment fields the model returns as lists; stored ", "-joined.
ENRICHMENT_LIST_FIELDS = ["tags", "investors", "linkedin_search_links"]
# Company columns that hold lists in one of several textual forms.
LIST_COLUMNS = ["tags", "investors", "ideal_roles", "technologies_used", "linkedin_search_links"]

PROCESSED_COMPANIES = _schema(("company", S), *[(f, S) for f in ENRICHMENT_FIELDS],
                              ("company_processed", B), ("last_updated", TS),
                              ("email_generated", B))
COMPANY_RESEARCH = _schema(("company", S), ("company_info", S), ("contact_info", S),
                           ("last_updated", TS))
COMPANY_CONTACTS = _schema(("company", S), ("contact_name", S), ("contact_email", S),
                           ("contact_linkedin_url", S), ("title", S), ("note", S),
                           ("added_at", TS))
CONTACT_PROFILES = _schema(("contact_email", S), ("linkedin_headline", S), ("bio_summary", S),
                           ("recent_posts", S), ("focus_areas", S), ("enriched_at", TS))
EMAIL_DRAFTS = _schema(("id", L), ("company", S), ("contact_name", S), ("contact_email", S),
                       ("draft_version", I), ("tone", S), ("draft_content", S), ("intent", S),
                       ("status", S), ("created_at", TS), ("send_date", TS), ("sent_at", TS))
REPLIES_LOG = _schema(("contact_email", S), ("company", S), ("reply_type", S),
                      ("reply_text", S), ("timestamp", TS))
API_ERRORS_LOG = _schema(("stage", S), ("company", S), ("contact_email", S),
                         ("error_message", S), ("timestamp", TS))
SEND_LOG = _schema(("draft_id", L), ("contact_email", S), ("company", S), ("sent_at", TS),
                   ("delivery_status", S))

# Inputs that are not stored tables of the application.
MODEL_RESPONSES = _schema(("request_id", S), ("stage", S), ("entity_key", S), ("slot", I),
                          ("prompt", S), ("response", S), ("error", S), ("called_at", TS))
REVIEW_DECISIONS = _schema(("decision_id", L), ("draft_id", L), ("new_content", S),
                           ("approve", B), ("send_date", TS))
INTENT_CATALOG = _schema(("intent", S), ("description", S), ("prompt", S))
COMPANY_SHEET = _schema(("_row", L), ("company", S), *[(f, S) for f in ENRICHMENT_FIELDS],
                        ("company_processed", S), ("email_generated", S))
RESEARCH_SHEET = _schema(("_row", L), ("company", S), ("company_info", S), ("contact_info", S))

# The eight tables the application keeps, with their declared schemas.
OUTREACH_TABLES: dict[str, T.StructType] = {
    "company_research": COMPANY_RESEARCH,
    "processed_companies": PROCESSED_COMPANIES,
    "company_contacts": COMPANY_CONTACTS,
    "contact_profiles": CONTACT_PROFILES,
    "email_drafts": EMAIL_DRAFTS,
    "replies_log": REPLIES_LOG,
    "api_errors_log": API_ERRORS_LOG,
    "send_log": SEND_LOG,
}

ALL_SCHEMAS: dict[str, T.StructType] = {
    **OUTREACH_TABLES,
    "model_responses": MODEL_RESPONSES,
    "review_decisions": REVIEW_DECISIONS,
    "intent_catalog": INTENT_CATALOG,
    "company_sheet": COMPANY_SHEET,
    "research_sheet": RESEARCH_SHEET,
}

# Keys of the keyed tables.
TABLE_KEYS: dict[str, str] = {
    "processed_companies": "company",
    "company_research": "company",
    "company_contacts": "contact_email",
    "contact_profiles": "contact_email",
    "email_drafts": "id",
}


@dataclass(frozen=True)
class TableSpec:
    """How a sheet export maps onto a keyed table.

    ``text_fields`` are copied as given and compared; ``flag_fields`` are
    parsed from sheet text and compared as booleans; ``stamp`` is set to the
    run time on insert or real change and never compared.
    """

    table: str
    sheet: str
    key: str
    text_fields: tuple[str, ...]
    flag_fields: tuple[str, ...] = ()
    stamp: str = "last_updated"
    order: str = "_row"
    columns: tuple[str, ...] = field(default=())

    @property
    def compared(self) -> tuple[str, ...]:
        return self.text_fields + self.flag_fields

    @property
    def sheet_columns(self) -> tuple[str, ...]:
        return (self.order, self.key) + self.text_fields + self.flag_fields


COMPANY_SPEC = TableSpec(
    table="processed_companies", sheet="company_sheet", key="company",
    text_fields=tuple(ENRICHMENT_FIELDS),
    flag_fields=("company_processed", "email_generated"),
    columns=tuple(PROCESSED_COMPANIES.fieldNames()),
)
RESEARCH_SPEC = TableSpec(
    table="company_research", sheet="research_sheet", key="company",
    text_fields=("company_info", "contact_info"),
    columns=tuple(COMPANY_RESEARCH.fieldNames()),
)
SYNC_SPECS = (COMPANY_SPEC, RESEARCH_SPEC)
