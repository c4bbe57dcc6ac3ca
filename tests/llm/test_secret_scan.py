"""Tests for secret scanning. All credentials are synthetic test data."""

import hashlib
import string
import uuid
import zlib
from random import Random
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from hiremill.llm import char_network, secret_scan
from hiremill.llm.char_network import CharNetwork, Example
from tests.compare import collect_sorted_rows
from tests.llm.texts import assert_extra_columns_preserved, documents, random_prose

FINDINGS_SCHEMA = "before STRING, value STRING, after STRING, is_secret BOOLEAN"


def finding(random):
    """Generate a labelled finding. Tokens are secrets; checksums, paths and UUIDs are not."""
    token = "".join(
        random.choices(string.ascii_letters + string.digits, k=random.randint(20, 90))
    )
    segments = ("".join(random.choices(string.ascii_lowercase, k=6)) for _ in range(3))
    path = "/srv/" + "/".join(segments)
    value = random.choice(
        [token, token, path, str(uuid.UUID(int=random.getrandbits(128)))]
    )
    prefix = random.choice(["auth: ", "Bearer ", "checksum: "])
    is_secret = value == token and prefix != "checksum: "
    return (
        f"{random_prose(random, 5)} {prefix}",
        value,
        f" {random_prose(random, 3)}",
        is_secret,
    )


@pytest.fixture(scope="module")
def detector(spark):
    random = Random(10)
    rows = [finding(random) for _ in range(2500)]
    edge_cases = [
        (None, "x" * 20, None, False),
        ("", None, "", True),
        ("", "unlabelled", "", None),
    ]
    edge_cases.append(rows[0])
    return secret_scan.train_detector(
        spark.createDataFrame(rows + edge_cases, FINDINGS_SCHEMA)
    )


def test_gradients_match_finite_differences():
    random = np.random.default_rng(0)
    network = CharNetwork(random)
    network.weights = {
        name: w.astype(float) + 0.01 for name, w in network.weights.items()
    }
    width = char_network.BEFORE + char_network.VALUE + char_network.AFTER
    chars = random.integers(0, 129, (width, 6))
    labels = np.array([0, 1] * 3)
    for name, gradient in network.gradients(chars, labels).items():
        step = 1e-8 * random.normal(size=gradient.shape)
        base_loss = network.loss(chars, labels)
        network.weights[name] += step
        assert network.loss(chars, labels) - base_loss == pytest.approx(
            (gradient * step).sum(), 1e-3
        )


def test_detects_unseen_secrets_by_value_and_context(spark, detector):
    random = Random(11)
    cases = [finding(random) for _ in range(1500)]
    docs = documents(spark, [(i, "".join(case[:3])) for i, case in enumerate(cases)])
    scanned = secret_scan.scan_secrets(docs, detector).collect()
    detected = {
        (row.doc_id, row.text[s.start : s.end]) for row in scanned for s in row.secrets
    }
    expected = {(i, case[1]) for i, case in enumerate(cases) if case[3]}
    assert len(detected & expected) >= 0.98 * max(len(expected), len(detected))
    probabilities = detector.probabilities([Example(*case[:3]) for case in cases])
    assert probabilities.sum() == pytest.approx(len(expected), rel=0.05)
    assert_extra_columns_preserved(scanned)


def test_lowers_thresholds_to_meet_target_recall(spark):
    random = Random(12)
    # Mislabel 10% of the negative examples so that no threshold separates the classes.
    rows = [
        (*case[:3], case[3] or random.random() < 0.1)
        for case in map(finding, [random] * 3000)
    ]
    detector = secret_scan.train_detector(
        spark.createDataFrame(rows[:2000], FINDINGS_SCHEMA), recall=0.97
    )
    held_out_scores = detector.probabilities(
        [Example(*row[:3]) for row in rows[2000:] if row[3]]
    )
    assert (
        max(detector.thresholds) < 0.5
        and np.mean(held_out_scores >= min(detector.thresholds)) > 0.93
    )


def test_large_training_set_preserves_base_rate_and_recall(spark):
    random = Random(14)
    # The features carry no signal, so the model can only learn the base rate of secrets.
    rows = [("", f"{random.getrandbits(64):x}", "", n % 20 == 0) for n in range(60_000)]
    table = pa.table(list(map(list, zip(*rows))), [*Example._fields, "is_secret"])
    detector = secret_scan.train_detector(spark.createDataFrame(table))
    probabilities = detector.probabilities([Example(*row[:3]) for row in rows[:2000]])
    assert probabilities.mean() == pytest.approx(1 / 20, rel=0.15)
    held_out = [
        Example(*row[:3]) for row in rows[::20] if zlib.crc32(row[1].encode()) % 4 == 0
    ]
    assert (
        np.mean(detector.probabilities(held_out) >= detector.thresholds[0] - 1e-9)
        >= 0.99
    )


def test_sharded_training_is_partition_independent_and_drops_no_findings(
    spark, monkeypatch
):
    monkeypatch.setattr(secret_scan, "SHARD_FINDINGS", 50)
    random = Random(15)
    rows = [finding(random) for _ in range(800)]
    training_row = next(row for row in rows if zlib.crc32(row[1].encode()) % 4)

    def train_filters(rows, n_partitions):
        findings = spark.createDataFrame(rows, FINDINGS_SCHEMA).repartition(
            n_partitions
        )
        return secret_scan.train_detector(findings).network.weights["filters"].tolist()

    assert (
        train_filters(rows, 1)
        == train_filters(rows[::-1], 5)
        != train_filters(list(set(rows) - {training_row}), 1)
    )


def test_rules_handle_edge_cases(spark):
    hex_digits = "0123456789abcdef" * 2
    key = "AKIA" + "EXAMPLE00000"
    cases = [
        (f'😀 Token" = "{hex_digits}"', "assign:2:44,hex:12:44"),
        (f"{key} {key[:-1]} {hex_digits[1:]}", "access:0:16"),
        (f"API_KEY:{key}", "assign:0:24,access:8:24"),
        ("secret=token: abcdefgh, passwd=1234567", ""),
        ("ſecret=12345678 toKen=12345678 token\t=12345678", ""),
        ("é " * 300_000 + "apikey=12345678", "assign:600000:600015"),
        *((None, ""), ("", "")),
    ]
    rows = [(i or None, text) for i, (text, _) in enumerate(cases)] + [(1, cases[1][0])]
    summary = secret_scan.summarize_secrets(
        secret_scan.scan_secrets(documents(spark, rows), None)
    )
    assert summary.count() == len(rows)
    for doc_id, *counts, digest, spans in summary.collect():
        assert spans == cases[doc_id or 0][1]
        assert digest == hashlib.sha256(spans.encode()).hexdigest()
        assert counts == [spans.count(kind) for kind in ("assign", "access", "hex")]


def test_assignment_span_includes_keyword_but_only_value_is_labelled_secret(spark):
    text = "billing_service_api_key : '12345678'"
    (span,) = secret_scan.find_rule_spans(text)
    assert text[span.start : span.end] == "api_key : '12345678"
    labelled = secret_scan.label_by_rules(documents(spark, [(1, text)]))
    labels = dict(collect_sorted_rows(labelled, "value", "is_secret"))
    assert labels == {"billing_service_api_key": None, "12345678": True}


def test_model_adds_detections_without_overriding_rule_matches(spark, detector):
    token = "".join(Random(13).choices(string.ascii_letters + string.digits, k=200_000))
    docs = documents(spark, [(1, f"password=aaaaaaaa and Bearer {token}"), (2, None)])
    summary = secret_scan.summarize_secrets(secret_scan.scan_secrets(docs, detector))
    assert collect_sorted_rows(summary, "spans") == [
        ("",),
        ("assign:0:17,learnt:29:200029",),
    ]


def test_rules_leave_ambiguous_candidates_unlabelled(spark):
    docs = documents(
        spark, [(1, "token=12345678 Internationalisation id: 2026-01-01"), (2, None)]
    )
    labels = dict(
        collect_sorted_rows(secret_scan.label_by_rules(docs), "value", "is_secret")
    )
    assert labels == {
        "12345678": True,
        "Internationalisation": False,
        "2026-01-01": None,
    }


def test_empty_input_returns_no_detector_and_no_rows(spark, detector):
    assert (
        secret_scan.train_detector(secret_scan.label_by_rules(documents(spark, [])))
        is None
    )
    assert secret_scan.scan_secrets(documents(spark, []), detector).collect() == []


def get_keyword_patterns():
    return [
        secret_scan.RULES["assign"][0],
        secret_scan.RULES["hex"][0],
        secret_scan._CANDIDATE_PATTERN,
    ]


def test_prefiltered_patterns_match_full_regex_scan():
    random = Random(16)
    keywords = [
        "password",
        "PassWD",
        "Secret",
        "TOKEN",
        "apiKey",
        "API_KEY",
        "ſecret",
        "to\u212aen",
    ]
    char_runs = [
        *("0123456789abcdef"[:n] for n in (7, 15, 16)),
        "fa" * 16,
        "ABCDEF",
        "." * 17,
        "://",
    ]
    fragments = [*keywords, *char_runs, *":= " * 4, *"\"'_+/.-,;)?zZ\n\0éİß😀\ud800"]
    texts = [
        "".join(random.choices(fragments, k=random.randrange(30)))
        for _ in range(20_000)
    ]
    for matcher in get_keyword_patterns():
        expected = [
            [match.regs for match in matcher.pattern.finditer(text)] for text in texts
        ]
        assert sum(map(len, expected)) > 1000
        assert [
            [match.regs for match in matcher.finditer(text)] for text in texts
        ] == expected


def test_regex_runs_only_at_candidate_offsets(monkeypatch):
    text = (
        "é plain words " * 1000
        + "token="
        + "0123456789abcdef" * 100
        + " more words" * 1000
    )
    for matcher in get_keyword_patterns():
        monkeypatch.setattr(matcher, "pattern", Mock(wraps=matcher.pattern))
        (match,) = matcher.finditer(text)
        matcher.pattern.match.assert_called_once_with(text, match.start())
