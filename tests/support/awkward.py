"""Generate small random input tables with many nulls, blanks, duplicates, ties and hot keys.

All data is synthetic, and some XML documents and archives are deliberately corrupted.
"""

import bz2
import hashlib
import random
from datetime import datetime, timedelta

from tests.support import builders as b

TEXTS = [
    None,
    "",
    " ",
    "\n",
    "plain",
    " padded \n",
    "a & b < c 'q' \\",
    "two\r\nlines",
    "\u00e9\U0001d4a9",
]
DATES = [
    None,
    "",
    " ",
    "19uu",
    "2001",
    "2005-03",
    "2006-01-02",
    "2008",
    "2009-12-31",
    "2010",
    "2012x",
    "2013",
    "0999",
]
DATESTAMPS = [
    None,
    "",
    "2015-12-31",
    "2016-01-01",
    "2016-01-01T08:00:00Z",
    "2017-01-01T23:00:00Z",
    "2017-01-02",
]
DOIS = [
    None,
    "",
    " ",
    "10.1/a",
    "10.1/A",
    "10.1/b 10.1/c",
    "\t10.1/d",
    "doi:10.1/a",
    "10.1/\u00c9",
    "10.1/\u00e9",
    "oai:x",
]
LAST_NAMES = [
    "Vale",
    "Vale",
    "Vale",
    "vale",
    "Vale ",
    "Orm",
    "\u00d6rm",
    "\u00d6rm",
    "Pike",
    "Quill",
    "Ash",
    "As",
    "",
]
FIRST_NAMES = ["Ida", "Ida", "I.", "", "hIda", "Bo", "Bo, Jr.", "\uff5e", "\U0001d4a9"]
FULL_NAMES = [
    None,
    "",
    " ",
    "Vale, Ida",
    "Vale,Ida, Jr.",
    "Orm",
    ", Bo",
    " , Bo",
    "Pike,\n Bo \nrest",
    "Ash,",
    "A\nB, C\rD",
]
WORDS = "alpha beta gamma delta eps zeta eta theta the of".split()
MONTHS = ["9912", "0001", "001", "0002", "0704", "0705"]


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    generator = _TableGenerator(seed)
    tables = generator.tables()
    feed_by_harvest = {row["harvest_id"]: row["feed"] for row in tables["oai_pages"]}
    retries = [
        row
        for row in generator.responses()
        if row["feed"] == feed_by_harvest[row["harvest_id"]]
    ]
    return tables | {"oai_retries": retries} | generator.store()


class _TableGenerator(random.Random):
    numbers = [str(n) for n in range(1, 61)] + ["07", "007", " 7"]
    eprints = (
        [f"0704.{n:04d}" for n in range(1, 25)]
        + [f"hep-th/99120{n:02d}" for n in range(8)]
        + ["a:b"]
    )

    def some(self, factory, max_count: int) -> list:
        return [factory() for _ in range(self.randint(0, max_count))]

    def mostly(self, default, *alternatives):
        return default if self.random() < 0.8 else self.choice(alternatives)

    def number(self) -> str:
        return "7" if self.random() < 0.25 else self.choice(self.numbers)

    def eprint_mention(self) -> str | None:
        return self.mostly(
            self.choice(["", "arXiv:"]) + self.choice(self.eprints),
            None,
            "",
            "arXiv:",
            "arXiv:arXiv:a:b",
        )

    def title(self) -> str | None:
        words = (
            self.sample(WORDS[: self.choice([5, 10])], self.randint(3, 5))
            + WORDS[: self.choice([0, 0, 9])]
        )
        return self.mostly(
            self.choice([" ", "-\n"]).join(
                self.mostly(word, word.upper()) for word in words
            ),
            *TEXTS,
        )

    def marc(self, record_id: str | None) -> str:
        def build_field(tag, **choices_by_code):
            subfields = [
                (code.strip("_"), self.choice(texts))
                for code, texts in choices_by_code.items()
                for _ in range(self.mostly(1, 2))
            ]
            return tag, self.sample(subfields, len(subfields))

        fields = [
            self.mostly(
                b.THEORY_SUBJECT_FIELD,
                build_field("650", _2=["arXiv"], a=["hep-th"]),
                build_field("651", a=TEXTS),
            ),
            *self.some(
                lambda: build_field(
                    "650",
                    _2=["INSPIRE", "arXiv", None],
                    a=["hep-th", "Theory-HEP", "x"],
                ),
                1,
            ),
            *[build_field("100", a=FULL_NAMES) for _ in range(self.mostly(1, 0, 2))],
            *self.some(lambda: build_field("700", a=FULL_NAMES, u=TEXTS), 3),
            *self.some(
                lambda: build_field(
                    "245", a=[*TEXTS, "withdrawn or canceled", "Withdrawn or canceled"]
                ),
                2,
            ),
            *self.some(lambda: build_field("520", a=TEXTS), 1),
            *self.some(lambda: build_field("024", a=DOIS), 2),
            *self.some(
                lambda: build_field(
                    "037",
                    _9=["arXiv", "arXiv", "x", None],
                    a=[self.eprint_mention()],
                    c=TEXTS,
                ),
                2,
            ),
            *self.some(
                lambda: build_field(
                    self.choice(["961", "502", "269", "260", "773"]),
                    x=DATES,
                    d=DATES,
                    c=DATES,
                    y=DATES,
                ),
                2,
            ),
            *self.some(
                lambda: build_field(
                    "999",
                    _0=[self.number(), self.number(), None, ""],
                    r=[self.eprint_mention()],
                    a=DOIS,
                ),
                4,
            ),
        ]
        return b.marc(
            self.mostly(record_id, self.number(), None, ""),
            *self.sample(fields, len(fields)),
            prefix=self.mostly("", "m:"),
        )

    def eprint(self, paper_id: str) -> str:
        def build_author():
            return "".join(
                b.build_xml_element(name, self.choice(TEXTS))
                for name in ("keyname", "forenames", "affiliation", "affiliation")
            )

        fields = {
            name: self.choice(TEXTS)
            for name in (
                "title",
                "abstract",
                "comments",
                "categories",
                "created",
                "other",
            )
        }
        return b.eprint(
            self.mostly(paper_id, paper_id, None, ""),
            *self.some(build_author, 3),
            doi=self.choice(DOIS),
            **fields,
        )

    def record(self, feed: str) -> str:
        paper_id = self.choice(self.eprints) if feed == "arxiv" else self.number()
        return b.record(
            self.mostly(
                self.eprint(paper_id) if feed == "arxiv" else self.marc(paper_id),
                None,
                "",
                self.eprint(paper_id),
            ),
            identifier=self.mostly(
                f"oai:example:{paper_id}", None, "", f"oai:{paper_id}"
            ),
            datestamp=self.choice(DATESTAMPS),
            sets=self.some(
                lambda: self.choice(
                    [
                        "physics:hep-th",
                        "physics:hep-thx",
                        "INSPIRE:HEP",
                        "INSPIRE:HEP:a",
                        "",
                    ]
                ),
                2,
            ),
            status=self.mostly(None, "deleted", "deleted", "Deleted"),
        )

    def responses(self) -> list[dict]:
        rows = []
        for harvest_id in range(14):
            feed = self.mostly(["arxiv", "inspire"][harvest_id % 2], "inspire", "other")
            day = self.randint(1, 24)
            date_range = {
                "from_day": self.mostly(
                    f"2016-01-{day:02d}", "2015-12-20", "2016-02-30", "2016-1-5"
                ),
                "until_day": self.mostly(
                    f"2016-01-{day + self.randint(0, 4):02d}",
                    None,
                    "2015-12-25",
                    "soon",
                ),
            }
            tokens = [
                None,
                *(
                    f"t {n}&"
                    for n in range(30 if harvest_id < 2 else self.randint(0, 4))
                ),
            ]
            response_log = []
            for sent_token, next_token in zip(
                tokens,
                [*tokens[1:], self.choice([None, "", None, "lost", *tokens[-3:]])],
            ):
                body = b.build_oai_page(
                    *self.some(lambda: self.record(feed), 4), token=next_token
                )
                invalid_bodies = [
                    None,
                    body[:-20],
                    body + "x",
                    "<html><p>busy</p></html>",
                    b.build_error_page("badResumptionToken", "x"),
                ]
                attempts = self.some(
                    lambda: (503, self.mostly(None, body)), self.mostly(0, 3)
                )
                if harvest_id >= 2 and self.random() < 0.25:
                    attempts.append(
                        self.choice(
                            [
                                (500, body),
                                (200, b.build_error_page("noRecordsMatch")),
                                (200, self.choice(invalid_bodies)),
                            ]
                        )
                    )
                attempts += [
                    (200, body),
                    *self.some(
                        lambda: (
                            self.choice([200, 503]),
                            self.choice([body, *invalid_bodies]),
                        ),
                        self.mostly(0, 2),
                    ),
                ]
                response_log += [
                    (sent_token, status, text) for status, text in attempts
                ]
            for _ in range(self.randint(0, 4)):
                response_log.insert(
                    self.randrange(len(response_log)), response_log.pop()
                )
            for i, (sent_token, status, text) in enumerate(response_log):
                page_id = (i << 22) + harvest_id - 3
                columns = {
                    "feed": feed,
                    "harvest_id": harvest_id,
                    "http_status": status,
                    "retry_after": self.choice([None, 0, 7]),
                }
                fetched_at = datetime(2016, 1, 29, 23) + timedelta(hours=i)
                rows.append(
                    b.logged(
                        page_id,
                        text,
                        sent_token,
                        fetched_at=fetched_at,
                        **columns,
                        **(date_range if i < 2 else {}),
                    )
                )
        return self.sample(rows, len(rows))

    def fetches(self) -> list[tuple]:
        rows = []
        for fetch_id in self.sample(range(1000), 130):
            requested_id = self.number()
            body = b.build_marc_collection(
                self.marc(requested_id), *self.some(lambda: self.marc("8"), 1)
            )
            body = self.mostly(body, body, None, body[:-9], b.build_marc_collection())
            rows.append(
                (
                    fetch_id,
                    requested_id,
                    datetime(2017, 1, 1),
                    self.mostly(200, 503, 503, 404),
                    self.choice([None, 5]),
                    body,
                )
            )
        return rows

    def file_name(self) -> str:
        stem = self.mostly(
            self.choice(self.eprints).replace("/", ""),
            "hep-ph9912001",
            "hep-thx1",
            "HEP-TH1",
            "._0704.0001",
            "_x",
            "\u00e9 %41",
        )
        return stem + self.mostly(
            ".pdf", "v2.pdf", ".pdf.bak", ".PDF", ".pdf.pdf", ".txt"
        )

    def archive(self, month: str) -> bytes | None:
        def build_member():
            folder = self.mostly(
                f"{month}/", "", f"/{month}/", f"{month}/../", f"{month}/old/"
            )
            return folder + self.file_name(), self.mostly(
                self.randbytes(self.randint(1, 700)), b"", None
            )

        valid_tar = b.build_tar((f"{month}/", None), *self.some(build_member, 9))
        return self.mostly(
            valid_tar,
            None,
            b"",
            b"<Error/>",
            b.build_tar((f"{month}/hep-th1.pdf", b"1"), ("x.pdf", bytes(900)))[:1700],
        )

    def files(self) -> dict[str, list]:
        chunks = [
            (b.chunk_url(month, number), month)
            for month in MONTHS
            for number in range(4)
        ]
        urls = [url for url, _ in chunks]
        source_listing = [
            f"2017-01-01 10:00   5  {url}{self.mostly('', '.md5', chr(13))}"
            for url in self.choices(urls, k=40)
        ]
        source_listing += [
            "",
            "WARNING: restart",
            "  DIR s3://bulk.example/pdf/",
            "s3://x/odd.tar",
            f"s3://a.tar {urls[0]}",
        ]
        own_listing = [
            f"{self.mostly('', ' ')}2017-01-01 10:00 {self.mostly(self.randint(0, 99), '9' * 16, '007')}"
            f"  s3://{self.mostly('own', 'b')}/{self.mostly('pdfs/', '', '/', 'pdfs/old pdfs/', 'in/')}"
            f"{self.file_name()}{self.mostly('', '', chr(13))}"
            for _ in range(60)
        ]
        own_listing += [
            "  DIR s3://own/pdfs/",
            "bare.pdf",
            f"2017-01-01 10:00 9 s3://own/compressed_pdfs/{self.choice(MONTHS)}.tbz",
        ]
        lines = (
            [("source", line) for line in source_listing]
            + [("own", line) for line in own_listing]
            + [("other", own_listing[0])]
        )
        folders = [f"{month}/" for month in MONTHS[:5]] * 2 + [
            "",
            "inbox/",
            "0001/old/",
        ]
        arxiv_stamps = [
            "arXiv:1 [hep-th] x",
            "xarXiv:1 hep-th",
            "arXiv:hep-th/1\r",
            "\u00e9arXiv: hep-th\u00e9",
            "arXiv:2 [hep-thx]",
            "a\rb",
            "",
        ]
        return {
            "store_listing": [
                (3 * n, *line) for n, line in enumerate(self.sample(lines, len(lines)))
            ],
            "pdf_chunks": [
                (url, self.archive(month)) for url, month in self.sample(chunks, 22)
            ],
            "chunk_ledger": list(
                zip(self.sample(range(-5, 99), 10), self.choices(urls, k=10))
            ),
            "pdf_files": [
                (
                    path,
                    self.randbytes(self.choice([0, 5, 512, 999])),
                    self.mostly("\n".join(self.sample(arxiv_stamps, 2)), None, ""),
                )
                for path in sorted(
                    {self.choice(folders) + self.file_name() for _ in range(70)}
                )
            ],
        }

    def pdf(self) -> bytes:
        citation_text = " ".join(
            f"arXiv:{paper_id}v1"
            for paper_id in [*self.eprints, "a-b/1.2", "07041.1", "HEP/1"]
        ).encode()
        text_operators = [
            b"(arXiv:1  [hep-th]) Tj",
            b"(arXiv:2 [gr-qc] _arXiv:0705.1) Tj T*\n(%b) Tj" % citation_text,
            b"( ) Tj",
        ]
        text_operators += [b"[(a\\(\\351 ) 20 (b)] TJ", b"<208041> Tj"]

        def build_stream(y_offset: int) -> bytes:
            lines = self.some(lambda: self.choice(text_operators) + b" T*\n", 3)
            return b"BT 12 TL 40 %d Td\n%bET" % (y_offset, b"".join(lines))

        valid_pdf = b.pdf(
            *self.some(lambda: [build_stream(300), build_stream(700)], 3),
            compressed=self.random() < 0.5,
        )
        return self.mostly(valid_pdf, valid_pdf[:-9], b"", b"<Error/>")

    def store(self) -> dict[str, list]:
        files = {(f"pdfs/{self.file_name()}", None): self.pdf() for _ in range(25)}
        objects = {
            path: self.mostly(content, None, content + b"\n")
            for (path, _), content in files.items()
        }
        for i in range(9):
            members = [(f"0704/{self.file_name()}", self.pdf()) for _ in range(5)]
            members.append((members[0][0], self.pdf()))
            tar_bytes = b.build_tar(("0704/", None), *members)
            valid_archive = bz2.compress(tar_bytes[:700]) + bz2.compress(
                tar_bytes[700:]
            )
            truncated_tar = b.build_tar(("a.pdf", bytes(900)))[:800]
            corrupt_archives = [
                valid_archive[:-5],
                valid_archive + b"x",
                bz2.compress(truncated_tar),
                b"",
                bz2.compress(b"x"),
            ]
            objects[f"compressed_pdfs/0704_{i}.tbz"] = (
                corrupt_archives[i] if i < len(corrupt_archives) else valid_archive
            )
            files |= {
                (f"compressed_pdfs/0704_{i}.tbz", name): content
                for name, content in members
            }
        checksums = [
            (
                *file_key,
                self.mostly(len(content), 1),
                self.mostly(str, str.upper)(hashlib.sha256(content).hexdigest()),
            )
            for file_key, content in self.choices(list(files.items()), k=120)
        ]
        entries = [
            (entry_id, *entry)
            for entry_id, entry in zip(self.sample(range(999), 120), checksums)
        ]
        return {"store_objects": list(objects.items()), "pdf_checksums": entries}

    def tables(self) -> dict[str, list]:
        choice = self.choice
        created_dates = [
            None,
            "",
            "2007-13-01",
            "2007-04-02",
            "2007-05",
            "2008-03-31",
            "2008-04-01",
            "2008-05-01",
        ]
        categories = [
            None,
            "",
            "hep-th",
            " hep-th gr-qc\nhep-th",
            "gr-qc hep-th",
            "HEP-TH",
        ]
        affiliations = [
            None,
            "",
            " ",
            "Made-up U",
            " made-up  u\n",
            "\u00c9cole X",
            "\u00e9cole x",
        ]
        references = [
            (
                self.number(),
                self.mostly(self.number(), None, "900", "901", self.number()),
            )
            for _ in range(130)
        ]
        references += [
            (citing, cited)
            for citing in self.sample(self.numbers, 14)
            for cited in self.sample(self.numbers[:7], 5)
        ]
        request_types = (
            ["add", "refresh", "delete"] * 4 + ["lookup", "author"] * 2 + ["neighbors"]
        )
        requests = [
            (
                request_id,
                request_type,
                self.mostly(
                    choice(self.eprints) if request_type == "lookup" else self.number(),
                    None,
                    "",
                    "3",
                    "4",
                ),
            )
            for request_id, request_type in zip(
                self.sample(range(999), 140), self.choices(request_types, k=140)
            )
        ]
        return self.files() | {
            "oai_pages": self.responses(),
            "marc_docs": self.fetches(),
            "arxiv_papers": [
                (
                    paper_id,
                    choice(TEXTS),
                    self.title(),
                    choice(DATESTAMPS[:5]),
                    choice(TEXTS),
                    choice(categories),
                    choice(created_dates),
                    choice(DOIS),
                    choice(TEXTS),
                )
                for paper_id in self.sample(self.eprints, 18)
            ],
            "arxiv_authors": [
                (
                    choice([None, *FIRST_NAMES]),
                    choice([None, *LAST_NAMES]),
                    choice(affiliations),
                    self.mostly(choice(self.eprints), self.eprints[0]),
                )
                for _ in range(80)
            ],
            "inspire_papers": [
                (
                    paper_id,
                    choice([None, self.eprint_mention()]),
                    choice(categories),
                    self.title(),
                    choice(DATESTAMPS[:5]),
                    choice(TEXTS),
                    choice(DATES),
                    choice(DOIS),
                )
                for paper_id in self.sample(self.numbers, 42)
            ],
            "inspire_authors": [
                (choice(FIRST_NAMES), choice(LAST_NAMES), self.number())
                for _ in range(150)
            ],
            "inspire_references": references,
            "paper_requests": [
                (
                    *request,
                    choice([None, *LAST_NAMES]),
                    choice([None, None, *FIRST_NAMES]),
                )
                for request in requests
            ],
        }
