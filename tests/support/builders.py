"""Builders for small test responses, archives and tables. All names, IDs and texts are synthetic."""

import io
import tarfile
import zlib
from datetime import datetime
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from citeloom.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}

THEORY_SUBJECT_FIELD = ("650", [("2", "INSPIRE"), ("a", "Theory-HEP")])


def create_arrow_table(schema: str, rows) -> pa.Table:
    """Create an Arrow table from dict or tuple rows, filling missing columns with null."""
    fields = [
        (name, _ARROW_TYPES[type_name])
        for name, type_name in map(str.split, SCHEMAS.get(schema, schema).split(", "))
    ]
    column_names = [name for name, _ in fields]
    return pa.Table.from_pylist(
        [
            row if isinstance(row, dict) else dict(zip(column_names, row))
            for row in rows
        ],
        pa.schema(fields),
    )


def create_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame, where `schema` is either a table name in `SCHEMAS` or a DDL string."""
    return spark.createDataFrame(create_arrow_table(schema, rows))


def write_tables(folder: Path, tables: dict[str, list]) -> Path:
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return folder


def build_xml_element(name: str, text: str | None, attributes: str = "") -> str:
    """Build an XML element containing `text`, or return an empty string if `text` is None."""
    if text is None:
        return ""
    return (
        f"<{name}{attributes}>{escape(text, {chr(13): '&#13;'})}</{name}>"
        if text
        else f"<{name}{attributes}/>"
    )


def marc(record_id: str | None, *fields, prefix: str = "") -> str:
    """Build a MARC record from (tag, [(code, text), ...]) fields."""
    content = build_xml_element(
        f"{prefix}controlfield", "x", ' tag="005"'
    ) + build_xml_element(f"{prefix}controlfield", record_id, ' tag="001"')
    for tag, subfields in fields:
        subfields_xml = "".join(
            build_xml_element(f"{prefix}subfield", text, f' code="{code}"')
            for code, text in subfields
        )
        content += f'\n<{prefix}datafield tag="{tag}" ind1=" ">{subfields_xml}</{prefix}datafield>'
    return f'<{prefix}record xmlns{":" + prefix[:-1] if prefix else ""}="urn:example:marc">{content}</{prefix}record>'


def build_theory_paper(record_id: str, title: str = "A title", cites=()) -> str:
    references = [("999", [("0", target)]) for target in cites]
    return marc(
        record_id,
        ("100", [("a", "Vale, Ida")]),
        ("245", [("a", title)]),
        THEORY_SUBJECT_FIELD,
        *references,
    )


def eprint(paper_id: str | None, *authors: str, **fields: str | None) -> str:
    content = build_xml_element("id", paper_id) + "".join(
        build_xml_element(name, text) for name, text in fields.items()
    )
    authors_xml = "".join(f"<author>{author}</author>" for author in authors)
    return f'<arXiv xmlns="urn:example:eprint">{content}{f"<authors>{authors_xml}</authors>" if authors else ""}</arXiv>'


def record(
    payload: str | None,
    identifier="oai:example:0",
    datestamp="2020-01-01",
    sets=(),
    status=None,
) -> str:
    header = build_xml_element("identifier", identifier) + build_xml_element(
        "datestamp", datestamp
    )
    header += "".join(build_xml_element("setSpec", name) for name in sets)
    status_attribute = f' status="{status}"' if status else ""
    metadata = "" if payload is None else f"<metadata>{payload}</metadata>"
    return f"<record><header{status_attribute}>{header}</header>{metadata}</record>"


def build_oai_response(content: str) -> str:
    return f'<?xml version="1.0" encoding="UTF-8"?>\n<OAI-PMH xmlns="urn:example:oai">\n{content}\n</OAI-PMH>\n'


def build_oai_page(*records: str, token: str | None = None) -> str:
    return build_oai_response(
        f"<ListRecords>{''.join(records)}{build_xml_element('resumptionToken', token, ' cursor="0"')}</ListRecords>"
    )


def build_error_page(*codes: str) -> str:
    return build_oai_response(
        "".join(f'<error code="{code}">no</error>' for code in codes)
    )


def build_marc_collection(*records: str) -> str:
    return f"<collection>\n{''.join(records)}</collection>"


def logged(
    page_id: int, body: str | None, sent_token: str | None = None, **columns
) -> dict:
    """Build an `oai_pages` row, with `columns` overriding the defaults."""
    row = {
        "page_id": page_id,
        "feed": "inspire",
        "harvest_id": 1,
        "set_spec": "INSPIRE:HEP",
        "from_day": "2020-01-01",
        "sent_token": sent_token,
        "fetched_at": datetime(2020, 2, 1),
        "http_status": 200,
        "body": body,
    }
    return row | columns


def chunk_url(month: str, chunk_number: int = 1) -> str:
    return f"s3://bulk.example/pdf/arXiv_pdf_{month}_{chunk_number:03d}.tar"


def build_tar(*members: tuple[str, bytes | None]) -> bytes:
    """Build a tar archive from (path, content) pairs.

    A content of None creates a directory if the path ends in a slash, and a symlink otherwise.
    """
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode="w") as archive:
        for path, content in members:
            header = tarfile.TarInfo(path)
            header.size = len(content or b"")
            if content is None:
                header.type = tarfile.DIRTYPE if path.endswith("/") else tarfile.SYMTYPE
            archive.addfile(header, io.BytesIO(content or b""))
    return buffer.getvalue()


def pdf(*pages: list[bytes], compressed: bool = False) -> bytes:
    """Build a PDF from each page's content streams, storing the pages in reverse order."""
    objects, page_refs = [], []
    for streams in reversed(pages):
        for stream in streams:
            filter_entry, data = (
                (b"/Filter /FlateDecode", zlib.compress(stream))
                if compressed
                else (b"", stream)
            )
            objects.append(
                b"<< /Length %d %b >>\nstream\n%b\nendstream"
                % (len(data), filter_entry, data)
            )
        content_refs = b" ".join(
            b"%d 0 R" % (len(objects) - offset)
            for offset in reversed(range(len(streams)))
        )
        objects.append(b"<< /Type /Page /Contents [%b] >>" % content_refs)
        page_refs.insert(0, b"%d 0 R" % len(objects))
    objects.append(b"<< /Type /Pages /Kids [%b] >>" % b" ".join(page_refs))
    objects.append(b"<< /Type /Catalog /Pages %d 0 R >>" % len(objects))
    body = b"".join(
        b"%d 0 obj\n%b\nendobj\n" % numbered_object
        for numbered_object in enumerate(objects, 1)
    )
    return b"%%PDF-1.4\n%btrailer\n<< /Root %d 0 R >>\n%%%%EOF\n" % (body, len(objects))


def write_files(folder: Path, files: dict[str, bytes]) -> str:
    for path, content in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(content)
    return str(folder)


def read_folder_files(folder: Path) -> dict[str, bytes]:
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in folder.rglob("*")
        if path.is_file()
    }
