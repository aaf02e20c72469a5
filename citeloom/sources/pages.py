"""Read and write responses as individual XML files, each in its declared encoding."""

import codecs
import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from citeloom.functions.text import sql_literal
from citeloom.runtime import storage
from citeloom.runtime.paths import SharedPath
from citeloom.runtime.skew import repartition_across_tasks
from citeloom.runtime.tasks import map_partitions
from citeloom.sources.folders import list_paths, write_files_with

# Schema of Spark's `binaryFile` data source.
FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

PAGE_IDS_PER_FOLDER = 10_000

_PAGES_PER_BATCH = 32
_XML_DECLARATION = re.compile(r"""<\?xml\s[^>]*?encoding\s*=\s*["']([\w.-]+)""")


def decode_xml(content: bytes) -> str:
    """Decode an XML file. Undecodable bytes become NUL, which never appears in well-formed XML."""
    has_utf16_bom = content.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE))
    encoding = (
        "utf-16"
        if has_utf16_bom
        else _get_declared_encoding(content[:200].decode("latin-1"))
    )
    try:
        return content.decode(encoding)
    except UnicodeDecodeError:
        return content.decode(encoding, "replace").replace(
            "\N{REPLACEMENT CHARACTER}", "\0"
        )


def _get_declared_encoding(xml_text: str) -> str:
    """Return the encoding in the XML declaration if it is known and ASCII-compatible, otherwise UTF-8."""
    declaration = _XML_DECLARATION.match(xml_text)
    try:
        return (
            declaration[1]
            if declaration and "<?xml".encode(declaration[1]) == b"<?xml"
            else "utf-8"
        )
    except LookupError:
        return "utf-8"


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read one saved response, or every file under a folder regardless of name or size, via `files_to_pages`."""
    root = SharedPath(spark, path)
    if root.is_file():
        return files_to_pages(spark.sql(f"SELECT {sql_literal(root.uri)} AS path"))
    files = list_paths(spark, path).selectExpr(
        f"concat({sql_literal(root.uri)}, '/', file_path) AS path"
    )
    return files_to_pages(repartition_across_tasks(files, "path"))


def files_to_pages(files: DataFrame) -> DataFrame:
    """Convert files (`path` and optional `content`) to pages with `page_id`, `file_path` and `body`.

    The last number in a file name is its `page_id`, which gives the arrival order. Files with
    the same number, or with none, are ordered by path.
    """

    def read_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            content = (
                row["content"] if "content" in row else storage.read_bytes(row["path"])
            )
            yield {"file_path": row["path"], "body": decode_xml(content)}

    page_id_expr = r"regexp_extract(substring_index(file_path, '/', -1), r'((?:^-)?[0-9]+)[^0-9]*\z', 1)"
    pages = map_partitions(
        files, read_partition, "file_path string, body string", _PAGES_PER_BATCH
    )
    return pages.selectExpr(
        f"try_cast({page_id_expr} AS bigint) AS page_id", "file_path", "body"
    )


def write_pages(pages: DataFrame, folder: str) -> None:
    """Write non-null response bodies as files that `read_pages` can read.

    Pages are bucketed into subfolders by ID range so that they can be listed in parallel.
    """
    path_expr = (
        f"concat(page_id DIV {PAGE_IDS_PER_FOLDER}, '/', page_id, '.xml') AS file_path"
    )
    files = pages.filter("body IS NOT NULL").selectExpr(path_expr, "body")
    write_files_with(
        files,
        folder,
        lambda row: row["body"].encode(
            _get_declared_encoding(row["body"]), "xmlcharrefreplace"
        ),
    )
