"""Tests for PII detection and redaction. All addresses, numbers and identifiers are synthetic."""

import random
import re
from hashlib import sha256

from swipewatch.llm import jobs
from swipewatch.llm.pii import BootstrapConfig, find_pii, redact_pii
from tests.llm.support import edge_case_rows, make_df, read_rows
from tests.support.data import assert_same_rows, collect_rows


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


PII_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda _: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 12 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def known(text):
    matches = (
        (kind, match)
        for kind, (pattern, _) in PII_FORMATS.items()
        for match in re.finditer(pattern, text or "")
    )
    return sorted(
        (
            (kind, *match.span())
            for kind, match in matches
            if PII_FORMATS[kind][1](match[0])
        ),
        key=lambda s: s[1],
    )


def test_report_detects_known_pii_formats(spark, corpus):
    def build_expected_row(doc_id, text):
        spans = known(text)
        serialised_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = (sum(span[0] == kind for span in spans) for kind in PII_FORMATS)
        return (
            doc_id,
            *counts,
            sha256(serialised_spans.encode()).hexdigest(),
            serialised_spans,
        )

    def drop_identifier_spans(row):
        return *row[:6], ",".join(
            span for span in row[6].split(",") if not span.startswith("identifier")
        )

    report_df = jobs.personal_data(spark, corpus)
    assert_same_rows(
        map(drop_identifier_spans, collect_rows(report_df)),
        [build_expected_row(*row) for row in read_rows(corpus)],
    )
    assert not re.search(
        "Python|Arrow|Pandas", report_df._jdf.queryExecution().executedPlan().toString()
    )


def test_known_formats_match_reference_regexes_on_dense_and_long_texts(spark):
    rng = random.Random(7)
    fragments = [*"0159.. -+(@_aé\U0001f600\n", "a@b.c", "255.", "256.", "1.2.3.4"]
    fragments += ["4242 4242 4242 4242", "+1 555 010", "000"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(4000)]
    texts += [
        "7" * 3000,
        "1 " * 100_000,
        "x@y" + ".z" * 50_000,
        "é a@example.com, 10.0.0.1;" * 10_000,
    ]
    pii_df = find_pii(
        make_df(spark, [*enumerate(texts), (-1, "a" * 300_000 + " @")]),
        bootstrap=BootstrapConfig(iterations=0),
    )
    pii_df = pii_df.selectExpr(
        "doc_id", "filter(spans, span -> span.kind != 'identifier')"
    )
    assert_same_rows(
        pii_df.collect(),
        [*((n, known(text)) for n, text in enumerate(texts)), (-1, [])],
    )


def test_bootstrapping_finds_unseen_identifiers_from_seed_contexts(
    spark, tiny_segments
):
    texts = [f"Please contact user{n}@example.com" for n in range(200)]
    texts += [
        f"Please contact HANDLE-{n:04d}\nhis login handle-{n:04d}" for n in range(30)
    ]
    texts += [f"see figure {n:04d}.01 below" for n in range(30)] + [
        "see figure 10.0.0.1 below"
    ]
    eval_texts = [
        "her login zz-77001",
        "unrelated handle-0003",
        "see figure 9999.99 below",
        "please contact support",
    ]
    docs_df = make_df(spark, [*enumerate(texts, 10), *enumerate(eval_texts)])

    def extract_pii_values(**options):
        rows = (
            find_pii(docs_df, **options)
            .where("doc_id < 10")
            .orderBy("doc_id")
            .collect()
        )
        return [
            [eval_texts[row.doc_id][span.start : span.end] for span in row.spans]
            for row in rows
        ]

    assert extract_pii_values() == [["zz-77001"], ["handle-0003"], [], []]
    seeds_df = spark.sql("select '9999.99' as value")
    assert extract_pii_values(
        seeds=seeds_df, bootstrap=BootstrapConfig(iterations=1)
    ) == [[], ["handle-0003"], ["9999.99"], []]


def test_redaction_changes_only_pii_spans(spark):
    redactions = {
        "\ufeff\U0001f600 a@example.com\ufeff, 10.0.0.1.": "\ufeff\U0001f600 <EMAIL>\ufeff, <IP>.",
        "root@10.0.0.1 +1 (202) 555-0100": "<EMAIL> <PHONE>",
        "from 10.0.0.1 4242424242424242 paid": "from <IP> paid",
        "pay 4242-4242-4242-4242 é": "pay <CARD> é",
    }
    clean_rows = [*edge_case_rows(), (7, "version 2.0", "en", "web", 1)]
    docs_df = make_df(
        spark,
        [
            *clean_rows,
            *((None, old, "en", "web", 1) for old in [*redactions, *redactions]),
        ],
    )
    expected_df = make_df(
        spark,
        [
            *clean_rows,
            *((None, new, "en", "web", len(new)) for new in 2 * [*redactions.values()]),
        ],
    )
    redacted_df = redact_pii(docs_df, length_column="n_chars")
    assert redacted_df.dtypes == docs_df.dtypes
    assert_same_rows(redacted_df, collect_rows(expected_df))
