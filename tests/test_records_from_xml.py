"""Check parsing of edge-case XML responses. All records are synthetic, and some are deliberately malformed."""

import random

from pyspark.sql import functions as F

from citeloom.feeds import ARXIV, INSPIRE
from citeloom.functions import names
from citeloom.functions.xml import is_plain
from citeloom.operators.oai import with_page_status
from tests.support import builders as b
from tests.support import by_hand
from tests.support.sessions import assert_same_rows

AUTHOR_FIELD = ("100", [("a", "Vale, Ida")])


def entries(spark, feed, *records):
    pages = b.create_df(
        spark, "page_id bigint, body string", [(1, b.build_oai_page(*records))]
    )
    return sorted(feed.entries(pages).collect(), key=lambda entry: entry.pos)


def test_page_states(spark):
    last_page = b.build_oai_page(b.record(None))
    expected = {
        last_page: "done",
        b.build_oai_page(token=""): "done",
        b.build_oai_page(token=" "): "more",
        "\N{BYTE ORDER MARK}" + last_page: "done",
        last_page + "<!-- took 2 s -->\n<?done?>": "done",
        last_page.replace(
            "<OAI-PMH", '<?xml-stylesheet href="a.xsl"?><!-- </a> -->\n<OAI-PMH'
        ): "done",
        '<o:a xmlns:o="urn:example"><o:ListRecords/></o:a >': "done",
        b.build_error_page("badVerb"): "no_list",
        "<!DOCTYPE html>\n<html><p>busy</p></html>": "no_list",
        "<a/>": "no_list",
        None: "corrupt",
        "": "corrupt",
        "busy": "corrupt",
        last_page[:-4]: "corrupt",
        last_page + "junk": "corrupt",
        last_page + "<a/>": "corrupt",
        last_page + last_page: "corrupt",
        "<html>a<br></html>": "corrupt",
        last_page + "<!-- </OAI-PMH> -->": "done",
        b.build_oai_page(b.record("<![CDATA[<x:y></OAI-PMH><!--]]>")): "done",
        "<a/><!-- </a> -->": "no_list",
        last_page.partition("\n")[2] * 2: "corrupt",
        last_page + "junk</OAI-PMH>": "corrupt",
        last_page + "<!-- a -- b -->": "corrupt",
        last_page + "<![CDATA[]]>": "corrupt",
        "<a/><a></a>": "corrupt",
        b.build_oai_page(b.record("<undeclared:record/>")): "corrupt",
        b.build_oai_page(b.record('<a b=">" undeclared:c = "1"/>')): "corrupt",
        b.build_oai_page(
            b.record('<a xml:lang="en" x:b="1" xmlns:x="urn:example"/>')
        ): "done",
        b.build_oai_page(
            b.record("""<a b='> x:c="1"'> x:d="2"<!-- <e x:f="3"> --></a>""")
        ): "done",
        b.build_oai_page(b.record("\uffff")): "corrupt",
        b.build_oai_page(b.record("&am<!-- -->p;")): "corrupt",
        **{
            b.build_oai_page(b.record(f"<{'p' * length}:a/>")): "corrupt"
            for length in (32, 33, 5_000)
        },
        b.build_oai_page(
            b.record('<p:a xmlns:p="urn:example"></p:a><p:b/>')
        ): "corrupt",
        b.build_oai_page(
            b.record('<p:a xmlns:p="urn:example"/><p:a></p:a>')
        ): "corrupt",
        b.build_oai_page(
            b.record('<p:a xmlns:p="urn:example"><q:b/></p:a>')
        ): "corrupt",
        b.build_oai_page(
            b.record('<p:a xmlns:p="urn:example"><p:a></p:a><p:b/></p:a>')
        ): "done",
        b.build_oai_page(b.record('<p:a xmlns:p=""></p:a>')): "corrupt",
        b.build_oai_page(b.record("<é:a/>")): "corrupt",
        b.build_oai_page(b.record('<é:a xmlns:é="urn:example"/>')): "done",
        b.build_oai_page(b.record("&made;")): "corrupt",
        b.build_oai_page(b.record("&made;")).replace(
            "<OAI-PMH", '<!DOCTYPE a [<!ENTITY made "up">]><OAI-PMH'
        ): "done",
        b.build_oai_page(b.record("&made;")).replace(
            "<OAI-PMH", '<!DOCTYPE a [<!ENTITY made SYSTEM "up">]><OAI-PMH'
        ): "corrupt",
    }
    pages = b.create_df(
        spark, "oai_pages", [b.logged(i, body) for i, body in enumerate(expected)]
    )
    assert dict(with_page_status(pages).select("body", "state").collect()) == expected


def test_internal_entities_expand_to_text_and_records(spark):
    doctype = f"""<!DOCTYPE a [<!ENTITY who "Gödel &amp; co"><!ENTITY more '{b.record(b.build_theory_paper("2"))}'>]>"""
    body = b.build_oai_page(
        b.record(b.build_theory_paper("1", "TITLE")), "&more;"
    ).replace("<OAI-PMH", f"{doctype}<OAI-PMH")
    parsed = INSPIRE.entries(
        b.create_df(
            spark,
            "page_id bigint, body string",
            [(1, body.replace("TITLE", "By &who;"))],
        )
    )
    assert_same_rows(
        parsed.select("pos", "id", "title"),
        [(0, "1", "By Gödel & co"), (1, "2", "A title")],
    )


def test_fuzzed_page_status_matches_namespace_aware_parser(spark):
    rng = random.Random(6)
    namespace_attrs = (
        'xmlns:xsi="urn:example:xsi" xsi:schemaLocation="a b" xmlns="urn:example:oai"'
    )
    valid_page = b.build_oai_page(
        b.record(b.marc("1", AUTHOR_FIELD, prefix="m:")),
        b.record(b.eprint("2")),
        token="t",
    )
    valid_page = valid_page.replace('xmlns="urn:example:oai"', namespace_attrs)
    fragments = [
        *"<>&:\"'=/ \0é",
        "",
        "m:",
        "xsi:",
        "]]>",
        "&#1;",
        "&#xFFFE;",
        ' tag="1"',
    ]
    fragments += ["<m:a/>", "<a>", "</a>", "<!---->"]

    def mutate_page() -> str:
        offset = rng.randrange(len(valid_page))
        return (
            valid_page[:offset]
            + rng.choice(fragments)
            + valid_page[offset + rng.choice([0, 0, 1, 9]) :]
        )

    pages = b.create_df(
        spark,
        "oai_pages",
        [b.logged(i, mutate_page() if i else valid_page) for i in range(6_000)],
    )
    results = (
        with_page_status(pages)
        .selectExpr("body", "state", f"{is_plain('body')} AS is_plain")
        .collect()
    )
    assert [
        row.body
        for row in results
        if (row.state == "corrupt") != (by_hand.parse_xml(row.body) is None)
    ] == []
    assert all(row.is_plain for row in results if row.body == valid_page)


def test_eprint_fields_distinguish_missing_from_empty(spark):
    populated_eprint = b.eprint(
        "0704.0010",
        title="one\n two",
        doi=" 10.1/a 10.1/b",
        abstract="\N{NO-BREAK SPACE} text\n",
    )
    missing, empty, full = entries(
        spark,
        ARXIV,
        b.record(b.eprint("1")),
        b.record(b.eprint("2", title="", doi=" ", abstract="")),
        b.record(populated_eprint.replace("</arXiv>", "<title>later</title></arXiv>")),
    )
    assert (missing.title, missing.doi, missing.abstract) == ("", "", "")
    assert (empty.title, empty.doi, empty.abstract) == (None, None, None)
    assert (full.id, full.title, full.doi, full.abstract) == (
        "0704.0010",
        "one\n two",
        "10.1/a",
        "text",
    )


def test_marc_rejection_reasons(spark):
    mismatched_subjects = [
        ("650", [("2", "INSPIRE"), ("a", "hep-th")]),
        ("650", [("2", "arXiv"), ("a", "Theory-HEP")]),
    ]
    cases = [
        (b.record(b.marc("1", AUTHOR_FIELD, b.THEORY_SUBJECT_FIELD)), None),
        (
            b.record(b.marc("1", ("100", []), b.THEORY_SUBJECT_FIELD, prefix="marc:")),
            None,
        ),
        (
            b.record(
                b.marc(
                    "1",
                    AUTHOR_FIELD,
                    b.THEORY_SUBJECT_FIELD,
                    ("245", [("a", "Withdrawn or canceled")]),
                )
            ),
            None,
        ),
        (
            b.record(
                b.marc("1", AUTHOR_FIELD, b.THEORY_SUBJECT_FIELD), status="deleted"
            ),
            "deleted",
        ),
        (b.record(None), "malformed"),
        (b.record(b.marc("", AUTHOR_FIELD, b.THEORY_SUBJECT_FIELD)), "malformed"),
        (b.record(b.marc("1", AUTHOR_FIELD, *mismatched_subjects)), "off_subject"),
        (
            b.record(
                b.marc(
                    "1",
                    AUTHOR_FIELD,
                    b.THEORY_SUBJECT_FIELD,
                    ("245", [("a", "withdrawn or canceled")]),
                )
            ),
            "withdrawn",
        ),
        (
            b.record(b.marc("1", ("700", [("a", "Orm")]), b.THEORY_SUBJECT_FIELD)),
            "no_author",
        ),
    ]
    records, rejections = zip(*cases)
    assert (
        tuple(entry.rejection for entry in entries(spark, INSPIRE, *records))
        == rejections
    )


def test_marc_fields_use_first_occurrence(spark):
    fields = [
        ("245", [("b", "subtitle")]),
        ("245", [("a", " \n")]),
        ("037", [("a", "REPORT-1")]),
        ("037", [("9", "arXiv"), ("a", "0704.0001")]),
        ("260", [("c", "1998")]),
        ("961", [("x", "")]),
        ("999", [("0", "07"), ("0", "07"), ("0", "")]),
        ("999", [("r", "0704.0002")]),
    ]
    (entry,) = entries(spark, INSPIRE, b.record(b.marc("007", *fields)))
    assert (entry.id, entry.title, entry.arxiv_id, entry.publication_date) == (
        "007",
        " \n",
        None,
        "",
    )
    assert entry.ref_ids == ["07", "07", ""]


def test_text_is_preserved_across_escapes_cdata_and_comments(spark):
    expected = {
        "&#32;": " ",
        "&#10;": "\n",
        "&#13;": "\r",
        "<![CDATA[ ]]>": " ",
        "\ufdd0": "\ufdd0",
        ">": ">",
        "&gt;>": ">>",
        "&#62;": ">",
        " <!-- c --> ": "  ",
        "a subfield b> ": "a subfield b> ",
        "Left<!-- c -->Right": "LeftRight",
        "Left<?skip this?> <!-- <subfield> -->Right": "Left Right",
        '<![CDATA[<subfield code="a"><!-- kept -->]]>': '<subfield code="a"><!-- kept -->',
    }
    for feed, payload in (
        (INSPIRE, b.build_theory_paper("1", "TITLE")),
        (ARXIV, b.eprint("1", title="TITLE")),
    ):
        parsed = entries(
            spark,
            feed,
            *(b.record(payload.replace("TITLE", raw_title)) for raw_title in expected),
        )
        assert [entry.title for entry in parsed] == list(expected.values())


def test_names_split_at_first_comma(spark):
    expected = {
        "Vale, Ida Q., Jr.": ("Vale", "Ida Q., Jr."),
        " Vale ,\n Ida \nrest": ("Vale", "Ida"),
        "Plain Collaboration": ("Plain Collaboration", ""),
        ",a,b": (",a,b", ""),
        "": ("", ""),
    }
    df = b.create_df(spark, "name string", [(name,) for name in expected])
    assert (
        dict(
            df.select(
                "name", F.struct(names.last_name("name"), names.first_name("name"))
            ).collect()
        )
        == expected
    )
