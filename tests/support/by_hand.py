"""Expected query results, computed row by row without Spark or the library.

Each public method of `ReferenceResults` is named after a query and returns its rows.
"""

import bz2
import hashlib
import io
import re
import tarfile
import zlib
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from datetime import date, timedelta
from functools import cached_property
from itertools import groupby, takewhile
from pathlib import Path
from xml.etree import ElementTree

import pyarrow.parquet as pq

EARLIEST_DATES = {"arxiv": "2007-05-23", "inspire": "1934-10-31"}
DATE_PATHS = ["961$x", "502$d", "269$c", "260$c", "773$d", "773$y"]
DATESTAMP_INDEX = {"arxiv": 3, "inspire": 4}


def first(values, default=None):
    return next(iter(values), default)


def children(node, *path) -> list:
    """Return the elements at a path of local names, following the first match at each intermediate step."""
    matches = (
        []
        if node is None
        else [child for child in node if child.tag.rpartition("}")[2] == path[0]]
    )
    return children(first(matches), *path[1:]) if path[1:] else matches


def texts(node, *path) -> list[str]:
    return [child.text or "" for child in children(node, *path)]


def parse_xml(body):
    try:
        return ElementTree.fromstring(body or "")
    except ElementTree.ParseError:
        return None


def get_subfield_values(datafield, code) -> list[str]:
    return [
        sub.text or ""
        for sub in children(datafield, "subfield")
        if sub.get("code") == code
    ]


def ascii_lower(text):
    return text and re.sub("[A-Z]", lambda letter: letter.group().lower(), text)


def strip_arxiv_prefix(eprint):
    return eprint and eprint.removeprefix("arXiv:")


def compute_size_and_checksum(content: bytes) -> tuple[int, str]:
    return len(content), hashlib.sha256(content).hexdigest()


def decompress_multistream_bzip2(compressed: bytes) -> bytes:
    decompressor = bz2.BZ2Decompressor()
    decompressed = decompressor.decompress(compressed)
    if not decompressor.eof:
        raise EOFError
    return decompressed + (
        decompress_multistream_bzip2(decompressor.unused_data)
        if decompressor.unused_data
        else b""
    )


def extract_pdf_pages(content: bytes) -> list[list[str]]:
    """Return the text lines of each PDF page, assuming one positioning or text operator per content stream line."""
    if not content.startswith(b"%PDF-") or b"%%EOF" not in content:
        return []
    objects = dict(re.findall(rb"(?s)\n(\d+) 0 obj\n(.*?)\nendobj", content))

    def resolve_object_refs(key: bytes, text: bytes) -> list[bytes]:
        return [
            objects[number]
            for number in re.findall(
                rb"(\d+) 0 R", text.partition(key)[2].partition(b">>")[0]
            )
        ]

    def unescape(literal: bytes) -> bytes:
        return re.sub(
            rb"\\(?:([0-7]{3})|(.))",
            lambda match: match[2] or bytes([int(match[1], 8)]),
            literal,
        )

    def extract_lines(page: bytes):
        for stream_object in resolve_object_refs(b"/Contents", page):
            header, stream = re.split(rb"stream\r?\n", stream_object, maxsplit=1)
            for line in (
                zlib.decompressobj().decompress(stream)
                if b"Flate" in header
                else stream
            ).split(b"\n"):
                if line.endswith(b" Td"):
                    y_position = int(line.split()[-2])
                elif re.search(rb" T[jJ]( T\*)?$", line):
                    strings = re.findall(rb"\(((?:\\.|[^\\)])*)\)|<(\w*)>", line)
                    fragments = (
                        unescape(literal) + bytes.fromhex(digits.decode())
                        for literal, digits in strings
                    )
                    yield -y_position, " ".join(
                        b"".join(fragments).decode("cp1252").split()
                    )
                    y_position -= 12

    return [
        [text for _, text in sorted(extract_lines(page)) if text]
        for page in resolve_object_refs(b"/Kids", content)
    ]


def group_by_key(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def compute_shortest_distances(neighbors: dict, start) -> dict:
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbor in neighbors.get(node, ()):
            if neighbor not in distances:
                distances[neighbor] = distances[node] + 1
                queue.append(neighbor)
    return distances


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    neighbors = group_by_key([*edges, *(edge[::-1] for edge in edges)])
    components = {}
    for node in nodes:
        if node not in components:
            component = set(compute_shortest_distances(neighbors, node)) & set(nodes)
            components |= dict.fromkeys(component, component)
    return components


@dataclass
class MarcRecord:
    feed: str
    place: tuple
    header: object = None
    metadata: object = None

    @cached_property
    def payload(self):
        return first(
            children(self.metadata, "arXiv" if self.feed == "arxiv" else "record")
        )

    def head(self, name):
        return first(texts(self.header, name))

    @property
    def deleted(self) -> bool:
        return self.header is not None and self.header.get("status") == "deleted"

    @property
    def header_id(self):
        return first((self.head("identifier") or "").split(":", 2)[2:])

    @cached_property
    def id(self):
        if self.feed == "arxiv":
            return first(texts(self.payload, "id")) or None
        return first(
            c.text
            for c in children(self.payload, "controlfield")
            if c.get("tag") == "001"
        )

    def fields(self, tag) -> list:
        return [
            datafield
            for datafield in children(self.payload, "datafield")
            if datafield.get("tag") == tag
        ]

    def values(self, *paths) -> list[str]:
        return [
            value
            for path in paths
            for datafield in self.fields(path[:3])
            for value in get_subfield_values(datafield, path[4:])
        ]

    @property
    def on_subject(self) -> bool:
        subjects = {
            (
                first(get_subfield_values(subject, "2")),
                first(get_subfield_values(subject, "a")),
            )
            for subject in self.fields("650")
        }
        return bool(subjects & {("INSPIRE", "Theory-HEP"), ("arXiv", "hep-th")})

    @cached_property
    def rejection(self):
        reasons = {"deleted": self.deleted, "malformed": not self.id}
        if self.feed == "inspire":
            reasons["off_subject"] = not self.on_subject
            reasons["withdrawn"] = (
                first(self.values("245$a")) == "withdrawn or canceled"
            )
            reasons["no_author"] = not self.fields("100")
        return first(reason for reason, applies in reasons.items() if applies)

    @staticmethod
    def _stored(node, name):
        return first((child.text for child in children(node, name)), "")

    @property
    def paper(self) -> tuple:
        if self.feed == "arxiv":
            names = ("title", "abstract", "categories", "created", "doi", "comments")
            title, abstract, categories, created, doi, comments = (
                self._stored(self.payload, name) for name in names
            )
            oai_id = self._stored(self.header, "identifier")
            datestamp = self._stored(self.header, "datestamp")
            abstract = abstract and abstract.strip()
            doi = doi and first(doi.split())
            return (
                self.id,
                oai_id,
                title,
                datestamp,
                abstract,
                categories,
                created,
                doi,
                comments,
            )
        report = first(self.fields("037"))
        eprint = [
            (
                first(get_subfield_values(report, code))
                if first(get_subfield_values(report, "9")) == "arXiv"
                else None
            )
            for code in "ac"
        ]
        title, abstract, doi = (
            first(self.values(path)) for path in ("245$a", "520$a", "024$a")
        )
        return (
            self.id,
            *eprint,
            title,
            self.head("datestamp"),
            abstract,
            first(self.values(*DATE_PATHS)),
            doi,
        )

    @property
    def authors(self) -> list[tuple]:
        if self.feed == "arxiv":
            author_nodes = children(self.payload, "authors", "author")
            return [
                tuple(
                    self._stored(author, name)
                    for name in ("forenames", "keyname", "affiliation")
                )
                for author in author_nodes
            ]
        names = [
            name
            for author in self.fields("100")[:1] + self.fields("700")
            for name in get_subfield_values(author, "a")[:1]
        ]
        parts = [
            (name, "", "") if name.startswith(",") else name.partition(",")
            for name in names
        ]
        return [
            (rest.lstrip().split("\n")[0].strip(), surname.strip())
            for surname, _, rest in parts
        ]

    @property
    def references(self) -> list:
        return [target or None for target in self.values("999$0")]


@dataclass
class Shelf:
    """An in-memory copy of one feed's tables, updated one paper at a time."""

    feed: str
    papers: dict
    authors: dict
    references: dict
    written: set = field(default_factory=set)

    def offer(self, record: MarcRecord) -> bool:
        if record.rejection or record.id in self.papers:
            return False
        self.papers[record.id] = record.paper
        self.authors[record.id] += record.authors
        self.references[record.id] += record.references
        self.written.add(record.id)
        return True

    def offer_all(self, records) -> "Shelf":
        for record in sorted(records, key=lambda record: record.place):
            self.offer(record)
        return self

    def remove(self, paper_id, even_unstored=False) -> None:
        if paper_id in self.papers or even_unstored:
            for table in (self.papers, self.authors, self.references):
                table.pop(paper_id, None)

    def counts(self, paper_id) -> tuple:
        return (len(self.authors[paper_id]), len(self.references[paper_id]))[
            : 1 if self.feed == "arxiv" else 2
        ]

    def rows(self) -> Counter:
        """Count the occurrences of each row, keyed by (table name, row)."""
        tables = {
            "papers": self.papers.values(),
            "authors": [
                (*author, paper_id)
                for paper_id, authors in self.authors.items()
                for author in authors
            ],
            "references": [
                (paper_id, target)
                for paper_id, targets in self.references.items()
                for target in targets
            ],
        }
        return Counter(
            (f"{self.feed}_{kind}", row)
            for kind, rows in tables.items()
            for row in rows
        )

    def overview(self) -> list[tuple]:
        return [
            (*row, *self.counts(paper_id), paper_id in self.written)
            for paper_id, row in self.papers.items()
        ]


class _ReferenceTables:
    def __init__(self, folder: Path):
        self._folder = folder

    def _rows(self, table) -> list[tuple]:
        return [
            tuple(row.values())
            for row in pq.read_table(self._folder / f"{table}.parquet").to_pylist()
        ]

    def _shelf(self, feed) -> Shelf:
        papers = {row[0]: row for row in self._rows(f"{feed}_papers")}
        authors = group_by_key(
            (row[-1], row[:-1]) for row in self._rows(f"{feed}_authors")
        )
        return Shelf(
            feed,
            papers,
            authors,
            group_by_key(self._rows("inspire_references") if feed == "inspire" else []),
        )

    def _asked(self, kind) -> set:
        return {row[2] for row in self._rows("paper_requests") if row[1] == kind} - {
            None
        }


class _FeedReference(_ReferenceTables):
    @cached_property
    def _log(self) -> list[dict]:
        return self._responses("oai_pages")

    def _responses(self, table) -> list[dict]:
        responses = sorted(
            pq.read_table(self._folder / f"{table}.parquet").to_pylist(),
            key=lambda row: row["page_id"],
        )
        for row in responses:
            root = parse_xml(row["body"]) if row["http_status"] == 200 else None
            row["token"] = first(texts(root, "ListRecords", "resumptionToken")) or None
            states = {
                "http_error": row["http_status"] != 200,
                "corrupt": root is None,
                "no_list": not children(root, "ListRecords"),
                "more": row["token"],
            }
            row["state"] = first(
                (state for state, applies in states.items() if applies), "done"
            )
            row["error"] = first(
                e.get("code")
                for e in children(root, "error")
                if row["state"] == "no_list"
            )
            row["wait"] = (30 if row["retry_after"] is None else row["retry_after"]) * (
                row["http_status"] == 503
            )
            row["records"] = [
                MarcRecord(
                    row["feed"],
                    (row["page_id"], pos),
                    first(children(node, "header")),
                    first(children(node, "metadata")),
                )
                for pos, node in enumerate(children(root, "ListRecords", "record"))
            ]
        return responses

    @cached_property
    def _harvests(self) -> dict:
        return group_by_key((row["harvest_id"], row) for row in self._log)

    def _records(self, feed=None) -> list[MarcRecord]:
        return [
            record
            for row in self._log
            for record in row["records"]
            if feed in (None, record.feed)
        ]

    def _identified(self, feed) -> list[MarcRecord]:
        return [
            record for record in self._records(feed) if record.id and not record.deleted
        ]

    def _first_versions(self) -> list[MarcRecord]:
        return [
            versions[0]
            for versions in group_by_key(
                (record.id, record) for record in self._identified("inspire")
            ).values()
        ]

    def _marc_records(self) -> list[tuple[str, MarcRecord]]:
        documents = [
            MarcRecord("inspire", (row[0], 0), None, parse_xml(row[5]))
            for row in self._rows("marc_docs")
            if row[3] == 200
        ]
        all_records = [("page", record) for record in self._records("inspire")] + [
            ("doc", record) for record in documents
        ]
        return [
            (origin, record)
            for origin, record in all_records
            if record.payload is not None
        ]

    def _start_day(self, feed) -> str:
        datestamps = [
            row[DATESTAMP_INDEX[feed]] for row in self._rows(f"{feed}_papers")
        ]
        return max(filter(None, datestamps), default=EARLIEST_DATES[feed]).partition(
            "T"
        )[0]

    @staticmethod
    def _walk(rows, start_token=None) -> list[tuple]:
        steps, sent_tokens = [], [start_token]
        while not steps or steps[-1][1] == "more":
            attempts = [row for row in rows if row["sent_token"] == sent_tokens[-1]]
            response = first(row for row in attempts if row["http_status"] != 503)
            wait = sum(
                row["wait"]
                for row in attempts
                if not response or row["page_id"] < response["page_id"]
            )
            response = response or {
                "page_id": None,
                "state": "unanswered",
                "token": None,
                "error": None,
                "records": [],
            }
            steps.append(
                (
                    response,
                    (
                        "loop"
                        if response["token"] and response["token"] in sent_tokens
                        else response["state"]
                    ),
                    wait,
                )
            )
            sent_tokens.append(response["token"])
        return steps

    def oai_records(self):
        return [
            (
                *(
                    r.feed,
                    *r.place,
                    r.head("identifier"),
                    r.head("datestamp"),
                    texts(r.header, "setSpec"),
                    r.deleted,
                ),
                bool(children(r.metadata, "arXiv") + children(r.metadata, "record")),
            )
            for r in self._records()
        ]

    def oai_page_status(self):
        return [
            (
                r["feed"],
                r["page_id"],
                r["state"],
                len(r["records"]),
                r["token"],
                r["error"],
            )
            for r in self._log
        ]

    def follow_token_chains(self):
        return [
            (harvest_id, step, response["page_id"], state, wait)
            for harvest_id, rows in self._harvests.items()
            for step, (response, state, wait) in enumerate(self._walk(rows), 1)
        ]

    def select_records(self):
        set_specs = {"arxiv": "physics:hep-th", "inspire": "INSPIRE:HEP"}
        return [
            row[:5]
            for row in self.oai_records()
            if row[0] in set_specs
            and any(
                name == set_specs[row[0]] or name.startswith(set_specs[row[0]] + ":")
                for name in row[5]
            )
            and "2016-01-01" <= (row[4] or "")[:10] <= "2017-01-01"
        ]

    def resume_points(self):
        for harvest_id, rows in self._harvests.items():
            feed = rows[0]["feed"]
            resume_point = restart_point = ("restart", None, rows[0]["from_day"])
            for row in rows:
                if row["state"] == "more":
                    resume_point = ("resume", row["token"], None)
                elif row["state"] == "done" or row["error"] == "noRecordsMatch":
                    resume_point = (
                        "advance",
                        None,
                        self._start_day(feed) if feed in EARLIEST_DATES else None,
                    )
                elif row["error"] == "badResumptionToken":
                    resume_point = restart_point
            yield harvest_id, feed, *resume_point

    def harvest_gaps(self):
        requested_days = defaultdict(set)
        covered_days = defaultdict(set)
        for rows in self._harvests.values():
            first_page = rows[0]
            last_page = self._walk(rows)[-1][0]
            until_day = (
                str(first_page["fetched_at"].date())
                if first_page["until_day"] is None
                else first_page["until_day"]
            )
            try:
                days = range(
                    date.fromisoformat(first_page["from_day"]).toordinal(),
                    date.fromisoformat(until_day).toordinal() + 1,
                )
            except ValueError:
                continue
            requested_days[first_page["feed"]].update(days)
            if last_page["state"] == "done" or last_page["error"] == "noRecordsMatch":
                covered_days[first_page["feed"]].update(days)
        for feed, days in requested_days.items():
            for is_covered, run in groupby(
                range(min(days, default=1), max(days, default=0) + 1),
                covered_days[feed].__contains__,
            ):
                if not is_covered:
                    start, *rest = map(date.fromordinal, run)
                    yield feed, start, start + timedelta(len(rest)), len(rest) + 1

    def stream_feed_health(self):
        def compute_metrics(row):
            status = row["http_status"]
            failed = status not in (200, 503)
            corrupt = row["state"] == "corrupt"
            return 1, status == 503, row["wait"], failed, corrupt, len(row["records"])

        daily_metrics = group_by_key(
            ((row["feed"], row["fetched_at"].date()), compute_metrics(row))
            for row in self._log
        )
        return [(*key, *map(sum, zip(*rows))) for key, rows in daily_metrics.items()]

    def _outcomes(self, feed, store):
        tables = self._shelf(feed)
        for record in self._records(feed):
            is_known = record.id in tables.papers and not record.deleted
            yield record, "known" if is_known else record.rejection or "added"
            if store:
                tables.offer(record)

    def ingest_report(self):
        return [
            (feed, *r.place, r.id, outcome)
            for feed in EARLIEST_DATES
            for r, outcome in self._outcomes(feed, store=True)
        ]

    def inspire_dry_run(self):
        return [
            (
                *r.place,
                r.id,
                outcome,
                *((r.paper[6], r.paper[3]) if outcome == "added" else (None, None)),
            )
            for r, outcome in self._outcomes("inspire", store=False)
        ]

    def stale_papers(self):
        for feed in EARLIEST_DATES:
            versions_by_id = group_by_key(
                (record.header_id, record) for record in self._records(feed)
            )
            for paper_id, row in self._shelf(feed).papers.items():
                stored_datestamp = row[DATESTAMP_INDEX[feed]]
                if newer := [
                    r
                    for r in versions_by_id[paper_id]
                    if (r.head("datestamp") or "") > (stored_datestamp or "")
                ]:
                    latest = max(newer, key=lambda r: (r.head("datestamp"), r.place))
                    action = "delete" if latest.deleted else "refresh"
                    yield feed, paper_id, stored_datestamp, latest.head(
                        "datestamp"
                    ), len(newer), action

    def arxiv_paper_rows(self):
        return [(*r.place, *r.paper) for r in self._identified("arxiv")]

    def inspire_paper_rows(self):
        return [(*r.place, *r.paper, r.rejection) for r in self._identified("inspire")]

    def arxiv_author_rows(self):
        return [
            (*r.place, r.id, *author)
            for r in self._identified("arxiv")
            for author in r.authors
        ]

    def inspire_author_rows(self):
        return [
            (*r.place, r.id, *author)
            for r in self._identified("inspire")
            for author in r.authors
        ]

    def inspire_reference_rows(self):
        return [
            (*r.place, r.id, target)
            for r in self._identified("inspire")
            for target in r.references
        ]

    def marc_values(self):
        return [
            (origin, *r.place, r.id, path, first(r.values(path)), r.values(path))
            for origin, r in self._marc_records()
            for path in ("024$a", "245$a", "700$u", "773$p")
        ]

    def publication_dates(self):
        return [
            (
                origin,
                *r.place,
                r.id,
                r.head("datestamp"),
                first(r.values(*DATE_PATHS)),
                first(filter(r.values, DATE_PATHS)),
            )
            for origin, r in self._marc_records()
        ]

    def marc_field_profile(self):
        occurrences_by_path = group_by_key(
            ((datafield.get("tag"), sub.get("code")), (r.place, sub.text))
            for r in self._records("inspire")
            for datafield in children(r.payload, "datafield")
            for sub in children(datafield, "subfield")
        )
        for path, occurrences in occurrences_by_path.items():
            per_record = Counter(position for position, _ in occurrences)
            values = [value for _, value in occurrences]
            n_distinct = len(set(values) - {None})
            yield *path, len(per_record), len(values), values.count(
                None
            ), n_distinct, max(per_record.values())

    def top_cited_from_pages(self):
        tables = Shelf("inspire", {}, group_by_key([]), group_by_key([])).offer_all(
            self._records("inspire")
        )
        citation_counts = Counter(
            target for targets in tables.references.values() for target in set(targets)
        )
        top_ids = sorted(
            tables.papers, key=lambda paper_id: (-citation_counts[paper_id], paper_id)
        )[:10]
        return [
            (rank, paper_id, tables.papers[paper_id][3], citation_counts[paper_id])
            for rank, paper_id in enumerate(top_ids, 1)
        ]

    def resolve_references(self):
        papers = sorted(self._rows("inspire_papers"))
        by_eprint = group_by_key((strip_arxiv_prefix(row[1]), row[0]) for row in papers)
        by_doi = group_by_key((ascii_lower(row[7]), row[0]) for row in papers)
        for record in self._first_versions():
            for index, reference in enumerate(record.fields("999")):
                eprint, doi = strip_arxiv_prefix(
                    first(get_subfield_values(reference, "r"))
                ), ascii_lower(
                    first(get_subfield_values(reference, "a"), "").removeprefix("doi:")
                )
                matches = [
                    (paper_id, "eprint") for paper_id in by_eprint[eprint] if eprint
                ]
                matches += [(paper_id, "doi") for paper_id in by_doi[doi] if doi]
                if not any(get_subfield_values(reference, "0")):
                    yield record.id, index, *first(matches, (None, None))

    def subject_labels(self) -> dict:
        return {
            record.id: record.on_subject if record.fields("650") else None
            for record in self._first_versions()
        }


class _ChangeReference(_FeedReference):
    def _due(self, feed, start_day=None) -> list:
        start_day = start_day or self._start_day(feed)
        return [
            rows
            for rows in self._harvests.values()
            if rows[0]["feed"] == feed
            and (rows[0]["until_day"] is None or rows[0]["until_day"] >= start_day)
        ]

    def _harvested(self, feed) -> Shelf:
        responses = [
            response for rows in self._due(feed) for response, *_ in self._walk(rows)
        ]
        return self._shelf(feed).offer_all(
            record for response in responses for record in response["records"]
        )

    def failed_harvests(self):
        for rows in self._due("inspire"):
            *prior_steps, (response, state, _) = self._walk(rows)
            failure = response["error"] or state
            prior_steps = {
                "loop": [*prior_steps, (response,)],
                "badResumptionToken": [],
            }.get(failure, prior_steps)
            if failure not in ("done", "noRecordsMatch"):
                window = (
                    rows[0]["harvest_id"],
                    rows[0]["from_day"],
                    rows[0]["until_day"],
                )
                yield *window, failure, len(prior_steps) + 1, (
                    prior_steps[-1][0]["token"] if prior_steps else None
                )

    def harvest_retry(self):
        retries = group_by_key(
            (row["harvest_id"], row) for row in self._responses("oai_retries")
        )

        def is_complete(steps) -> bool:
            return steps[-1][1] == "done" or steps[-1][0]["error"] == "noRecordsMatch"

        def get_resume_token(steps):
            if not is_complete(steps) and steps[-1][0]["error"] != "badResumptionToken":
                return first(
                    response["token"]
                    for response, state, _ in reversed(steps)
                    if state in ("more", "loop")
                )

        def load_records(tables, chains) -> Counter:
            records = [
                (r, harvest_id)
                for harvest_id, steps in chains.items()
                for step in steps
                for r in step[0]["records"]
            ]
            return Counter(
                harvest_id
                for r, harvest_id in sorted(records, key=lambda pair: pair[0].place)
                if tables.offer(r)
            )

        for feed in EARLIEST_DATES:
            tables, chains = self._shelf(feed), {
                rows[0]["harvest_id"]: self._walk(rows) for rows in self._due(feed)
            }
            retry_chains = {
                h: self._walk(retries[h], get_resume_token(chain))
                for h, chain in chains.items()
                if not is_complete(chain)
            }
            initial_counts = load_records(tables, chains)
            retry_counts = load_records(tables, retry_chains)
            for harvest_id, steps in chains.items():
                retry_steps = retry_chains.get(harvest_id)
                outcome = (
                    "complete"
                    if not retry_steps
                    else "closed" if is_complete(retry_steps) else "open"
                )
                states = steps[-1][1], retry_steps and retry_steps[-1][1]
                yield harvest_id, feed, get_resume_token(
                    steps
                ), *states, outcome, initial_counts[harvest_id], retry_counts[
                    harvest_id
                ]

    def live_harvest(self):
        for feed, start_day in EARLIEST_DATES.items():
            resumed_page_ids = [
                row["page_id"]
                for row in self._log
                if row["feed"] == feed and row["sent_token"] is not None
            ]
            chains = [
                [response for response, *_ in self._walk(rows)]
                for rows in self._due(feed, start_day)
            ]
            tables, early_responses = (
                Shelf(feed, {}, group_by_key([]), group_by_key([])),
                [],
            )
            for responses in chains if resumed_page_ids else ():
                stall_page_id = resumed_page_ids[(len(resumed_page_ids) - 1) // 2]
                early_responses += takewhile(
                    lambda response: response["page_id"] is None
                    or response["page_id"] < stall_page_id,
                    responses,
                )
            early_ids = set(
                tables.offer_all(
                    record
                    for response in early_responses
                    for record in response["records"]
                ).papers
            )
            tables.offer_all(
                record
                for responses in chains
                for response in responses
                for record in response["records"]
            )
            for paper_id in tables.papers:
                yield feed, paper_id, paper_id in early_ids, len(
                    tables.authors[paper_id]
                ), len(tables.references[paper_id])

    def set_aside_records(self):
        for row in self._log:
            if row["feed"] in EARLIEST_DATES and row["state"] == "corrupt":
                yield row["feed"], row["page_id"], None, None, "ill_formed_page"
        for record in self._records("arxiv") + self._records("inspire"):
            if record.rejection == "malformed":
                yield record.feed, *record.place, record.head(
                    "identifier"
                ), "no_payload_or_id"

    @cached_property
    def _fetchable(self) -> dict:
        responses = {
            row[1]: row
            for row in sorted(self._rows("marc_docs"), reverse=True)
            if row[3] != 503
        }
        records = {
            requested_id: MarcRecord("inspire", (row[0],), None, parse_xml(row[5]))
            for requested_id, row in responses.items()
            if row[3] == 200
        }
        return {
            requested_id: record
            for requested_id, record in records.items()
            if record.id
        }

    def _fetch(self, ids) -> list[MarcRecord]:
        return [
            self._fetchable[requested_id]
            for requested_id in ids
            if requested_id in self._fetchable
        ]

    def _refreshed(self, tables, ids) -> Shelf:
        for requested_id in set(ids) & set(self._fetchable):
            tables.remove(requested_id)
        return tables.offer_all(self._fetch(ids))

    def arxiv_harvest(self):
        return self._harvested("arxiv").overview()

    def inspire_harvest(self):
        return self._harvested("inspire").overview()

    def arxiv_load_files(self):
        return self._shelf("arxiv").offer_all(self._records("arxiv")).overview()

    def inspire_load_files(self):
        return self._shelf("inspire").offer_all(self._records("inspire")).overview()

    stream_arxiv_ingest, stream_inspire_ingest = arxiv_load_files, inspire_load_files

    def add_records(self):
        return (
            self._shelf("inspire").offer_all(self._fetch(self._asked("add"))).overview()
        )

    def refresh_papers(self):
        return self._refreshed(
            self._shelf("inspire"), self._asked("refresh")
        ).overview()

    def stream_paper_changes(self):
        tables = self._shelf("inspire")
        for _, kind, paper_id, *_ in sorted(self._rows("paper_requests")):
            if kind == "add":
                tables.offer_all(self._fetch([paper_id]))
            elif kind == "refresh":
                self._refreshed(tables, [paper_id])
            elif kind == "delete":
                tables.remove(paper_id)
        return tables.overview()

    def repair_dateless_papers(self):
        undated_ids = [row[0] for row in self._rows("inspire_papers") if row[6] is None]
        tables = self._refreshed(self._shelf("inspire"), undated_ids)
        for paper_id in undated_ids:
            if row := tables.papers.get(paper_id):
                outcome = "still_dateless" if row[6] is None else "dated"
                if paper_id not in self._fetchable:
                    outcome = "fetch_failed"
                yield paper_id, outcome, row[6], row[4], *tables.counts(paper_id)
            else:
                yield paper_id, "removed", None, None, 0, 0

    def crawl_missing_citations(self):
        tables, requested_ids, depth, added_ids = (
            self._shelf("inspire"),
            {None},
            0,
            True,
        )
        while added_ids:
            stored_ids, depth = set(tables.papers), depth + 1
            missing_ids = (
                {
                    target
                    for paper_id in stored_ids
                    for target in tables.references[paper_id]
                }
                - stored_ids
                - requested_ids
            )
            requested_ids |= missing_ids
            added_ids = (
                set(tables.offer_all(self._fetch(missing_ids)).papers) - stored_ids
            )
            yield from (
                (
                    paper_id,
                    depth,
                    tables.papers[paper_id][3],
                    tables.papers[paper_id][6],
                    tables.counts(paper_id)[1],
                )
                for paper_id in added_ids
            )

    def _revised(self, feed) -> Shelf:
        tables = self._shelf(feed)
        stored_datestamps = {
            paper_id: row[DATESTAMP_INDEX[feed]] or ""
            for paper_id, row in tables.papers.items()
        }
        for paper_id, versions in group_by_key(
            (r.header_id if r.deleted else r.id, r) for r in self._records(feed)
        ).items():
            latest = max(versions, key=lambda r: (r.head("datestamp") or "", r.place))
            if (latest.head("datestamp") or "") >= stored_datestamps.get(paper_id, ""):
                tables.remove(paper_id, even_unstored=True)
                tables.offer(latest)
        return tables

    def _merged(self, feed):
        tables = self._revised(feed)
        stored_papers = self._shelf(feed).papers
        return [
            (
                *row,
                (
                    "kept"
                    if not was_written
                    else "updated" if row[0] in stored_papers else "inserted"
                ),
            )
            for *row, was_written in tables.overview()
        ]

    def upsert_arxiv_revisions(self):
        return self._merged("arxiv")

    def upsert_inspire_revisions(self):
        return self._merged("inspire")

    def ship_corpus_changes(self):
        inspire_tables = self._refreshed(self._shelf("inspire"), self._asked("refresh"))
        for paper_id in self._asked("delete"):
            inspire_tables.remove(paper_id)
        old_counts = self._shelf("arxiv").rows() + self._shelf("inspire").rows()
        new_counts = self._revised("arxiv").rows() + inspire_tables.rows()
        return [
            (*row, old_counts[row], new_counts[row])
            for row in old_counts | new_counts
            if old_counts[row] != new_counts[row]
        ]

    def compact_corpus(self):
        deleted_ids = self._asked("delete") & set(self._shelf("inspire").papers)
        for table in (
            "arxiv_papers",
            "arxiv_authors",
            "inspire_papers",
            "inspire_authors",
            "inspire_references",
        ):
            paper_id_index = -1 if table.endswith("authors") else 0
            rows = [
                row
                for row in self._rows(table)
                if table.startswith("arxiv") or row[paper_id_index] not in deleted_ids
            ]
            for index, column in enumerate(
                pq.read_schema(self._folder / f"{table}.parquet").names
            ):
                values = [row[index] for row in rows]
                yield table, column, index + 1, len(values), values.count(
                    None
                ), values.count("")


class _FileReference(_ChangeReference):
    @cached_property
    def _archives(self) -> dict:
        members_by_url = {}
        for url, archive_bytes in sorted(self._rows("pdf_chunks")):
            try:
                with tarfile.open(fileobj=io.BytesIO(archive_bytes or b"")) as archive:
                    members = [
                        (index, m.name, archive.extractfile(m).read())
                        for index, m in enumerate(archive)
                        if m.isfile()
                    ]
            except tarfile.TarError:
                continue
            members_by_url[url] = [member for member in members if ".pdf" in member[1]]
        return members_by_url

    def _listed(self) -> set[str]:
        lines = [
            line for _, store, line in self._rows("store_listing") if store == "source"
        ]
        return {
            line[line.index("s3:") : line.rindex("tar") + 3]
            for line in lines
            if "tar" in line.partition("s3:")[2]
        }

    def _newly_finished(self) -> list[str]:
        return sorted(
            self._listed().intersection(self._archives)
            - {url for _, url in self._rows("chunk_ledger")}
        )

    def unreadable_chunks(self):
        content_by_url = dict(self._rows("pdf_chunks"))
        for url in self._listed() - set(self._archives):
            yield url, (
                "missing"
                if content_by_url.get(url) is None
                else "cut_off" if b"ustar" in content_by_url[url] else "not_a_tar"
            )

    def archive_members(self):
        return [
            (url, index, path, *compute_size_and_checksum(content))
            for url, members in self._archives.items()
            for index, path, content in members
        ]

    def route_files(self, eprints=None):
        eprints = eprints or self._shelf("arxiv").papers
        for member in self.archive_members():
            name = member[2].rpartition("/")[2]
            route_by_name = re.match("[A-Za-z]", name)
            is_selected = (
                bool(re.match("hep-th[0-9]", name))
                if route_by_name
                else name.replace(".pdf", "", 1) in eprints
            )
            yield *member, "name" if route_by_name else "catalog", is_selected, (
                name if is_selected else None
            )

    def _kept(self, eprints=None) -> list[tuple]:
        pending_urls = set(self._newly_finished())
        return [
            (path, name, url, size, sha)
            for url, _, path, size, sha, _, _, name in self.route_files(eprints)
            if name and url in pending_urls
        ]

    def publish_pdfs(self, eprints=None):
        return list(
            {
                name: (name, *metadata) for _, name, *metadata in self._kept(eprints)
            }.values()
        )

    stream_publish_pdfs = publish_pdfs

    def save_pdfs_locally(self):
        rows_by_path = {path: (path, *metadata) for path, _, *metadata in self._kept()}
        return [
            row
            for path, row in rows_by_path.items()
            if not path.startswith("/") and ".." not in path.split("/")
        ]

    def record_done_chunks(self):
        entries = self._rows("chunk_ledger")
        new_entries = enumerate(
            self._newly_finished(), max((seq for seq, _ in entries), default=0) + 1
        )
        return [(*entry, False) for entry in entries] + [
            (*entry, True) for entry in new_entries
        ]

    def mirror_pdf_months(self):
        processed_urls = {url for _, url in self._rows("chunk_ledger")}
        files = {
            path: compute_size_and_checksum(content)
            for path, content, _ in self._rows("pdf_files")
        }
        files |= {
            row[2]: row[3:5]
            for row in self.route_files()
            if row[-1] and row[0] not in processed_urls
        }
        months = {url.split("_")[-2] for url in processed_urls | set(self._archives)}
        for path, size_and_checksum in files.items():
            if (match := re.fullmatch(r"([0-9]+)/[^./][^/]*\.pdf", path)) and match[
                1
            ] in months:
                yield f"{match[1]}.tbz", path, *size_and_checksum

    def backfill_pdfs(self):
        own_listing = [
            line for _, store, line in self._rows("store_listing") if store == "own"
        ]
        processed_urls = sorted({url for _, url in self._rows("chunk_ledger")})
        for paper_id in self._shelf("arxiv").papers:
            name = paper_id.replace("/", "") + ".pdf"
            if any(line.endswith(f"/pdfs/{name}") for line in own_listing):
                continue
            month = first(re.findall("[0-9]{4}", name))
            chunks = [
                url
                for url in processed_urls
                if month and re.search(rf"arXiv_pdf_{month}_[0-9]+\.tar\Z", url)
            ]
            members = [
                (url, *member)
                for url in chunks
                for member in self._archives.get(url, [])
            ]
            if matches := [
                (url, *compute_size_and_checksum(content))
                for url, _, path, content in members
                if path.split("/")[-1] == name
            ]:
                yield paper_id, name, "recovered", *matches[-1]
            else:
                outcome = (
                    "unreadable"
                    if set(chunks) - set(self._archives)
                    else "not_found" if chunks else "no_chunk"
                )
                yield paper_id, name, outcome, None, None, None

    @cached_property
    def _store(self) -> tuple[dict, set]:
        """File contents keyed by (object path, archive member), and the paths of unreadable bundles."""
        files, unreadable = {}, set()
        for path, content in self._rows("store_objects"):
            if content is not None and not path.endswith(".tbz"):
                files[path, None] = content
            elif content is not None:
                try:
                    with tarfile.open(
                        fileobj=io.BytesIO(decompress_multistream_bzip2(content)),
                        mode="r:",
                    ) as bundle:
                        files |= {
                            (path, m.name): bundle.extractfile(m).read()
                            for m in bundle
                            if m.isfile()
                        }
                except (OSError, EOFError, tarfile.TarError):
                    unreadable.add(path)
        return files, unreadable

    def pdf_integrity(self):
        files, unreadable = self._store
        recorded = {
            row[1:3]: (row[3], row[4].lower())
            for row in sorted(self._rows("pdf_checksums"))
        }
        for file_key in {*files, *recorded}:
            actual = (
                compute_size_and_checksum(files[file_key])
                if file_key in files
                else (None, None)
            )
            states = {
                "unreadable": file_key[0] in unreadable,
                "missing": file_key not in files,
                "unrecorded": file_key not in recorded,
                "ok": actual == recorded.get(file_key),
            }
            yield *file_key, *actual, first(
                (state for state, applies in states.items() if applies), "changed"
            )

    def extract_pdf_text(self):
        for (path, member), content in self._store[0].items():
            if (member or path).endswith(".pdf"):
                pages = extract_pdf_pages(content)
                lines = [line for page in pages for line in page]
                arxiv_stamp = first(
                    (line for line in lines if re.search(r"(?a)\barXiv:", line)), ""
                )
                text = "\n".join(lines) if pages else None
                yield path, member, len(pages) or None, text, bool(
                    re.search(r"(?a)\bhep-th\b", arxiv_stamp)
                )

    def mine_pdf_citations(self):
        ids_by_filename = group_by_key(
            (paper_id.replace("/", "") + ".pdf", paper_id)
            for paper_id in self._shelf("arxiv").papers
        )
        inspire_ids_by_eprint = group_by_key(
            (strip_arxiv_prefix(row[1]), row[0]) for row in self._rows("inspire_papers")
        )
        references = set(self._rows("inspire_references"))
        citations = {
            (citing_id, cited_id)
            for path, member, _, text, _ in self.extract_pdf_text()
            for citing_id in ids_by_filename[(member or path).split("/")[-1]]
            for cited_id in re.findall(
                r"(?a)\barXiv:(\d{4}\.\d+|[a-z-]+/\d+)", text or ""
            )
            if cited_id != citing_id
        }
        for citing_id, cited_id in citations:
            pairs = {
                (src, dst)
                for src in inspire_ids_by_eprint[citing_id]
                for dst in inspire_ids_by_eprint[cited_id]
            }
            yield citing_id, cited_id, (
                "known" if pairs & references else "new" if pairs else "unlinked"
            )

    def sync_corpus(self):
        arxiv_tables = self._harvested("arxiv")
        inspire_counts = Counter(
            strip_arxiv_prefix(row[1])
            for row in self._harvested("inspire").papers.values()
        )
        published_checksums = {
            row[0]: row[-1] for row in self.publish_pdfs(arxiv_tables.papers)
        }
        return [
            (
                paper_id,
                paper_id in arxiv_tables.written,
                inspire_counts[paper_id],
                published_checksums.get(paper_id.replace("/", "") + ".pdf"),
            )
            for paper_id in arxiv_tables.papers
        ]


class _GraphReference(_ReferenceTables):
    @cached_property
    def years(self) -> dict:
        """The publication year of each stored INSPIRE paper, or None if unknown."""
        return {
            row[0]: int(row[6][:4]) if re.match("[0-9]{4}", row[6] or "") else None
            for row in self._rows("inspire_papers")
        }

    @cached_property
    def citations(self) -> set:
        return {
            (src, dst)
            for src, dst in self._rows("inspire_references")
            if src != dst and src in self.years and dst in self.years
        }

    @cached_property
    def authorships(self) -> set:
        return {
            ((last_name, given_name), paper_id)
            for given_name, last_name, paper_id in self._rows("inspire_authors")
            if last_name and paper_id in self.years
        }

    def citation_components(self):
        return [
            (paper_id, min(component), len(component))
            for paper_id, component in find_connected_components(
                self.years, self.citations
            ).items()
        ]

    def citation_ancestry(self):
        adjacency = group_by_key(self.citations)
        seed_ids = self._asked("neighbors") & set(self.years)
        distances_by_paper = group_by_key(
            (paper_id, (distance, seed_id))
            for seed_id in seed_ids
            for paper_id, distance in compute_shortest_distances(
                adjacency, seed_id
            ).items()
        )
        return [
            (paper_id, *min(distances))
            for paper_id, distances in distances_by_paper.items()
        ]

    def citation_cycles(self):
        adjacency = group_by_key(self.citations)
        reachable = {
            paper_id: compute_shortest_distances(adjacency, paper_id)
            for paper_id in self.years
        }
        strong_components = {
            paper_id: [
                other_id
                for other_id in reachable[paper_id]
                if paper_id in reachable[other_id]
            ]
            for paper_id in reachable
        }
        return [
            (paper_id, min(component), len(component))
            for paper_id, component in strong_components.items()
            if len(component) > 1
        ]

    def same_work_clusters(self):
        nodes = {
            f"arxiv:{row[0]}": (row[0], row[7]) for row in self._rows("arxiv_papers")
        }
        nodes |= {
            f"inspire:{row[0]}": (strip_arxiv_prefix(row[1]), row[7])
            for row in self._rows("inspire_papers")
        }
        edges = [
            (node, ("eprint", eprint)) for node, (eprint, _) in nodes.items() if eprint
        ]
        edges += [
            (node, ("doi", ascii_lower(doi)))
            for node, (_, doi) in nodes.items()
            if (doi or "").startswith("10.")
        ]
        return [
            (*node.split(":", 1), min(component), len(component))
            for node, component in find_connected_components(nodes, edges).items()
        ]

    def collaboration_distance(self):
        n_papers = Counter(author for author, _ in self.authorships)
        top_author = min(
            n_papers, key=lambda author: (-n_papers[author], author), default=None
        )
        hops = compute_shortest_distances(
            group_by_key(
                [*self.authorships, *(edge[::-1] for edge in self.authorships)]
            ),
            top_author,
        )
        return [
            (*author, hops[author] // 2 if author in hops else None)
            for author in n_papers
        ]


class ReferenceResults(_FileReference, _GraphReference):
    """Expected query results for one folder of input tables."""

    def table(self, name: str) -> list[tuple]:
        return self._rows(name)
