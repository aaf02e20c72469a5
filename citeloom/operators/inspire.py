"""Transform INSPIRE MARC records into rows for the three `inspire_*` tables.

These tables store missing values as null and empty values as ''. Values are not trimmed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeloom.functions import marc, names
from citeloom.functions.text import sql_literal
from citeloom.operators.oai import parse_xml, explode_records
from citeloom.sources.tables import CORPUS_COLUMNS

Subjects = Sequence[tuple[str, str]]

# The (scheme, term) pairs that identify theoretical high-energy physics.
THEORY_SUBJECTS = (("INSPIRE", "Theory-HEP"), ("arXiv", "hep-th"))

# MARC paths for a record's date, in priority order: catalog entry, thesis, preprint, imprint,
# journal date, journal year.
DATE_MARC_PATHS = ("961$x", "502$d", "269$c", "260$c", "773$d", "773$y")

# The placeholder title that INSPIRE gives to withdrawn records.
WITHDRAWN_TITLE = "withdrawn or canceled"

_RECORD_SCHEMA = f"record array<struct<{marc.SCHEMA}>>"


def parse_page_payloads(pages: DataFrame, keep_pages: bool = False) -> DataFrame:
    """Parse feed pages into one row per record, with its header, MARC `payload` (if any) and `id`."""
    records = explode_records(
        pages, _RECORD_SCHEMA, marc.with_marked_values, keep_pages
    )
    payloads = records.selectExpr(
        "* EXCEPT (metadata, set_specs)", "metadata.record[0] AS payload"
    )
    return payloads.selectExpr("*", f"{marc.record_id()} AS id")


def parse_document_payloads(documents: DataFrame) -> DataFrame:
    """Parse individually fetched documents into one row each, using the first record as the `payload`.

    These documents have no header, so `datestamp` is null.
    """
    payloads = parse_xml(documents, _RECORD_SCHEMA, marc.with_marked_values).selectExpr(
        "* EXCEPT (body, root)",
        "root IS NOT NULL AS well_formed",
        "CAST(NULL AS string) AS datestamp",
        "false AS is_deleted",
        "root.record[0] AS payload",
    )
    return payloads.selectExpr("*", f"{marc.record_id()} AS id")


def parse_marc_records(pages: DataFrame, documents: DataFrame) -> DataFrame:
    """Union the payloads of feed pages and individual documents, tagged with `origin` and `origin_id`."""
    common_cols = ("id", "datestamp", "payload")
    page_records = parse_page_payloads(pages).selectExpr(
        "'page' AS origin", "page_id AS origin_id", "pos", *common_cols
    )
    doc_records = parse_document_payloads(documents).selectExpr(
        "'doc' AS origin", "fetch_id AS origin_id", "0 AS pos", *common_cols
    )
    return page_records.union(doc_records).filter("payload IS NOT NULL")


def filter_live_records(payloads: DataFrame) -> DataFrame:
    """Keep records that have an id and are not marked as deleted."""
    return payloads.filter("NOT is_deleted AND id IS NOT NULL")


def build_inspire_entries(
    payloads: DataFrame, subjects: Subjects = THEORY_SUBJECTS
) -> DataFrame:
    """Build one entry per record, with paper columns, `authors`, `ref_ids` and a `rejection` reason (null if valid).

    The e-print id is read only from the primary report number (the first 037 field). A record must
    have a first-author field (100), although that field does not have to contain a name.
    """
    report_field = f"get({marc.fields('037')}, 0)"
    is_eprint = f"{marc.first_subfield(report_field, '9')} = 'arXiv'"
    author_fields = f"concat(slice({marc.fields('100')}, 1, 1), {marc.fields('700')})"
    title = marc.first_value("245$a")
    return payloads.selectExpr(
        "* EXCEPT (payload)",
        f"IF({is_eprint}, {marc.first_subfield(report_field, 'a')}, NULL) AS arxiv_id",
        f"IF({is_eprint}, {marc.first_subfield(report_field, 'c')}, NULL) AS arxiv_category",
        f"{title} AS title",
        f"{marc.first_value('520$a')} AS abstract",
        f"{marc.first_value(*DATE_MARC_PATHS)} AS publication_date",
        f"{marc.first_value('024$a')} AS doi",
        f"flatten(transform({author_fields}, f -> slice({marc.subfields('f', 'a')}, 1, 1))) AS authors",
        f"{marc.all_values('999$0')} AS ref_ids",
        f"""CASE WHEN is_deleted THEN 'deleted'
                 WHEN id IS NULL THEN 'malformed'
                 WHEN NOT {marc.has_subject(subjects)} THEN 'off_subject'
                 WHEN {title} = {sql_literal(WITHDRAWN_TITLE)} THEN 'withdrawn'
                 WHEN size({marc.fields("100")}) = 0 THEN 'no_author' END AS rejection""",
    )


def author_rows(entries: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode entries into one row per author name, including duplicates, with `extra_cols` as leading columns."""
    return entries.selectExpr(
        *extra_cols, "id AS paper_id", "explode(authors) AS name"
    ).select(
        *extra_cols,
        "paper_id",
        names.first_name("name").alias("first_name"),
        names.last_name("name").alias("last_name"),
    )


def explode_references(entries: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode entries into one row per cited INSPIRE id, unnormalized. Empty ids become a null `ref_id`."""
    references = entries.selectExpr(*extra_cols, "id", "explode(ref_ids) AS ref_id")
    return references.selectExpr(*extra_cols, "id", "nullif(ref_id, '') AS ref_id")


def table_rows(entries: DataFrame) -> dict[str, DataFrame]:
    """Return the rows to append for these entries, keyed by table name."""
    return {
        "inspire_papers": entries.select(*CORPUS_COLUMNS["inspire_papers"]),
        "inspire_authors": author_rows(entries),
        "inspire_references": explode_references(entries),
    }


def extract_marc_values(payloads: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Return one row per payload and `marc_path`, with its `first_value` and `all_values`."""
    stack_args = ", ".join(
        f"{sql_literal(path)}, {marc.all_values(path)}" for path in paths
    )
    values = payloads.selectExpr(
        "* EXCEPT (payload)",
        f"stack({len(paths)}, {stack_args}) AS (marc_path, all_values)",
    )
    return values.selectExpr(
        "* EXCEPT (all_values)", "get(all_values, 0) AS first_value", "all_values"
    )


def with_publication_dates(
    payloads: DataFrame, paths: Sequence[str] = DATE_MARC_PATHS
) -> DataFrame:
    """Add each record's `publication_date` and the `date_path` it was read from."""
    when_clauses = " ".join(
        f"WHEN {marc.first_value(path)} IS NOT NULL THEN {sql_literal(path)}"
        for path in paths
    )
    return payloads.selectExpr(
        "* EXCEPT (payload)",
        f"{marc.first_value(*paths)} AS publication_date",
        f"CASE {when_clauses} END AS date_path",
    )


def profile_fields(payloads: DataFrame) -> DataFrame:
    """Profile each tag and code: record count, total, empty and distinct value counts, and maximum per record.

    Subfields are sorted within each record, so repeated occurrences are numbered without a shuffle.
    Rows are then pre-aggregated by value before being grouped by tag and code.
    """
    valid_subfields = (
        f"filter({marc.all_subfields()}, s -> s.tag IS NOT NULL AND s.code IS NOT NULL)"
    )
    records = payloads.selectExpr(
        f"explode(array(sort_array({valid_subfields}))) AS subfields"
    ).selectExpr(
        "subfields",
        """filter(transform(subfields, (s, i) -> i),
                  i -> NOT (subfields[i].tag <=> get(subfields, i - 1).tag
                            AND subfields[i].code <=> get(subfields, i - 1).code)) AS starts""",
    )
    values = records.selectExpr(
        """inline(transform(subfields, (s, i) ->
               struct(s.tag, s.code, s.value, i + 1 - array_max(filter(starts, start -> start <= i)) AS nth)))"""
    )
    value_counts = values.groupBy("tag", "code", "value").agg(
        F.expr("count(*) AS n"),
        F.expr("count_if(nth = 1) AS n_first"),
        F.expr("max(nth) AS most"),
    )
    return value_counts.groupBy("tag", "code").agg(
        F.expr("sum(n_first) AS n_records"),
        F.expr("sum(n) AS n_values"),
        F.expr("sum(IF(value = '', n, 0)) AS n_empty"),
        F.expr("count_if(value <> '') AS n_distinct"),
        F.expr("CAST(max(most) AS bigint) AS max_per_record"),
    )
