"""Queries that run each operator with production settings, as ``(spark, data_dir)`` functions over Parquet tables.

Each ``*_SQL`` constant is the DuckDB reference implementation of the query below it.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.llm import (
    chat,
    divergence,
    layouts,
    licenses,
    lines,
    minhash,
    mixing,
    neighbours,
    packing,
    quality,
    simhash,
    spelling,
    substrings,
    warc,
)
from citeloom.llm.documents import words
from citeloom.llm.tokens import read_tokenizer
from citeloom.runtime.scratch import new_scratch_folder
from citeloom.sources.tables import get_table_path

SOURCE_WEIGHT_CYCLE = (5, 2, 1)
QUERY_ID_STEP = 50
NEAR_DUPLICATE_THRESHOLD = 0.85

_LOWER_TEXT_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(get_table_path(data_dir, name))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base statistics and whether it passes the rules and the model trained on `labels`."""
    docs = _read_texts(spark, data_dir)
    model = quality.fit_quality_model(docs, read_table(spark, data_dir, "labels"))
    return quality.assess_quality(docs, model).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "score",
    )


def formatted_conversations(
    spark: SparkSession, data_dir: str, extra_records: DataFrame | None = None
) -> DataFrame:
    """Format `conversations` and any `extra_records` (in any supported layout), and return digests of the output."""
    turns = read_table(spark, data_dir, "conversations")
    records = turns.select(
        "conv_id", "turn", layouts.to_record("role", "text").alias("record")
    )
    if extra_records is not None:
        records = records.unionByName(extra_records)
    return chat.compute_conversation_digests(
        chat.format_conversations(layouts.normalize_turns(records))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document, with source weights cycling 5, 2, 1 and a budget of 150% of all words."""
    docs = read_table(spark, data_dir, "documents")
    plan = mixing.mixing_plan(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE)
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
       CASE WHEN payload_bytes >= 100 AND first < page_id THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN record_type = 'revisit' THEN first END AS refers_to
FROM payloads
"""


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all `pages` to WARC files, with duplicate payloads as revisit records, and read the records back."""
    chunks = warc.build_page_chunks(
        read_table(spark, data_dir, "pages"), datetime.now(UTC)
    )
    files = warc.write_archives(
        chunks, new_scratch_folder(spark, "warc"), in_order=True
    )
    return warc.resolve_archived_pages(warc.read_chunks(files))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours in `embeddings` for each vector whose id is divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % QUERY_ID_STEP == 0)
    return neighbours.find_nearest_neighbours(
        neighbours.build_index(embeddings), queries
    )


REPEATED_PASSAGES_SQL = r"""
WITH words AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents)
), windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 50 THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), judged AS (
    SELECT *, bool_or(later) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed
    FROM (SELECT *, passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS later FROM windows)
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents, and return word counts and a digest of the remaining text."""
    kept_sha256 = F.sha2(F.array_join(words("text"), " "), 256).alias("kept_sha256")
    deduplicated = substrings.remove_repeated_passages(_read_texts(spark, data_dir))
    return deduplicated.select("doc_id", "n_words", "n_removed", kept_sha256)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license phrases and notices found in each document."""
    return licenses.scan_licenses(_read_texts(spark, data_dir))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the minimum id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(_read_texts(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


REPEATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, generate_subscripts(lines, 1) AS place, unnest(lines) AS line
    FROM (SELECT doc_id, string_split(text, chr(10)) AS lines FROM documents)
), windows AS (
    SELECT *, line || chr(10) || lead(line, 1) OVER onward || chr(10) || lead(line, 2) OVER onward AS three
    FROM lines WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
), ranked AS (
    SELECT *, regexp_matches(coalesce(three, ''), '[^\x20\x09-\x0D]')
              AND row_number() OVER (PARTITION BY three ORDER BY doc_id, place) > 1 AS later
    FROM windows
), judged AS (
    SELECT *, bool_or(later) OVER (PARTITION BY doc_id ORDER BY place ROWS 2 PRECEDING) AS removed FROM ranked
)
SELECT doc_id, count(line) AS n_lines, count(*) FILTER (removed) AS n_removed,
       IF(n_lines > 0, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT removed), ''), NULL) AS text
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without previously seen three-line spans, and the number of lines removed."""
    return lines.remove_repeated_lines(_read_texts(spark, data_dir)).select(
        "doc_id", "n_lines", "n_removed", "text"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences, and return each piece's position and the checksum of its token ids."""
    return packing.pack_documents(
        _read_texts(spark, data_dir), read_tokenizer()
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


SOURCE_DIVERGENCE_SQL = rf"""
WITH docs AS (
    SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source, text FROM documents
), uses AS (
    SELECT * EXCLUDE (text), unnest(regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM docs
), kept AS (
    SELECT lang, term, count(*) AS lang_n FROM uses GROUP BY ALL HAVING count(DISTINCT doc_id) >= 30
), groups AS (
    SELECT DISTINCT lang, source FROM docs
), shares AS (
    SELECT lang, source, term, n,
           1000000000::HUGEINT * (coalesce(n, 0) + 5) // sum(coalesce(n, 0) + 5) OVER own AS p,
           1000000000::HUGEINT * (lang_n + 5) // sum(lang_n + 5) OVER own AS q
    FROM groups JOIN kept USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS n FROM uses GROUP BY ALL) USING (lang, source, term)
    WINDOW own AS (PARTITION BY lang, source)
), differences AS (
    SELECT lang, a.source, b.source AS item, abs(a.p - b.p) AS f FROM shares a JOIN shares b USING (lang, term)
    UNION ALL SELECT lang, a.source, b.source, 0 FROM groups a JOIN groups b USING (lang)
), items AS (
    SELECT lang, source, 'pair' AS part, item, sum(f)::BIGINT AS value
    FROM differences WHERE source <> item GROUP BY ALL
    UNION ALL SELECT lang, source, 'term', term, (p - q)::BIGINT FROM shares WHERE n > 0 AND p > q
)
SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM items QUALIFY part = 'pair' OR rank <= 50
"""


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return term-distribution distances between same-language sources, and each source's 50 most overrepresented terms."""
    return divergence.audit_sources(read_table(spark, data_dir, "documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near duplicates at 85% similarity of their 5-word shingles, and flag the document kept from each group."""
    return minhash.near_copy_groups(
        _read_texts(spark, data_dir),
        minhash.SimilarityJoinConfig(threshold=NEAR_DUPLICATE_THRESHOLD),
    )


# Groups spelling variants. Expects a `words` table with one row per occurrence of a `word`.
VARIANTS_OF_WORDS_SQL = """
WITH RECURSIVE counts AS (
    SELECT word, count(*) AS n FROM words WHERE length(word) >= 5 GROUP BY word HAVING n >= 3
), shortened AS (
    SELECT word, place, word[:place] || word[place + 2:] AS rest
    FROM (SELECT word, unnest(range(length(word))) AS place FROM counts)
), near AS (
    SELECT a.word, b.word AS other FROM shortened a JOIN shortened b USING (place, rest) WHERE a.word <> b.word
    UNION SELECT word, rest FROM shortened
    UNION SELECT rest, word FROM shortened
), formed AS (
    SELECT own.word, own.n, count(theirs.n) AS n_near, IF(max(theirs.n) >= 2 * own.n, max(theirs.n), NULL) AS form_n,
           IF(form_n IS NULL, NULL, first(theirs.word ORDER BY theirs.n DESC, theirs.word)) AS form
    FROM counts own LEFT JOIN near USING (word) LEFT JOIN counts theirs ON theirs.word = other GROUP BY own.word, own.n
), paths(word, root, form) AS (
    SELECT word, word, form FROM formed
    UNION ALL SELECT paths.word, formed.word, formed.form FROM paths JOIN formed ON formed.word = paths.form
)
SELECT word, formed.form, root, n, n_near, form_n FROM formed JOIN paths USING (word) WHERE paths.form IS NULL
"""

WORD_VARIANTS_SQL = rf"""
WITH words AS (SELECT unnest(regexp_extract_all({_LOWER_TEXT_SQL}, '[a-z\x{{C0}}-\x{{FF}}]+')) AS word FROM documents)
SELECT * FROM ({VARIANTS_OF_WORDS_SQL})
"""


def word_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's more frequent spelling at edit distance one, and the root it resolves to transitively."""
    return spelling.spelling_variants(_read_texts(spark, data_dir))
