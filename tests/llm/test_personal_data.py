"""Test PII detection and redaction. All names, addresses and numbers are fictional."""

import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import length, size

from caretally.llm.pii.boosting import BoostedTrees
from caretally.llm.pii.examples import generate_synthetic_examples
from caretally.llm.pii.generators import RULE_BASED_KINDS
from caretally.llm.pii.model import fit_span_model
from caretally.llm.pii.redaction import find_personal_data


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value, digits: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value, digits: 12 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value, digits: 9 <= len(digits) <= 15),
}


def brute_force_pii_spans(text):
    spans = [
        (match.start(), kind, match.end())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[0])


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(generate_synthetic_examples(spark))


def test_rule_based_spans_match_reference_rules(table, model):
    rng = random.Random(8)
    fragments = [
        *"a@b.c",
        "_d@e.f",
        "x.y@example.org",
        "10.0.0.255",
        "1.2.3.256",
        "0000000000001",
        "+1 (555) 010-0199",
    ]
    fragments += ["4111 1111 1111 1111", "000000000000", *"+-0 4 9  ()\n\x01é😀٣"]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(25)))) for n in range(600)
    ]
    for row in find_personal_data(table(rows), model).collect():
        assert [
            span[:3] for span in row.spans if span.kind in RULE_BASED_KINDS
        ] == brute_force_pii_spans(rows[row.doc_id][1])


def test_model_detections_depend_on_context(table, model):
    cases = {
        "😀 Mail pat@example.org or call 202-555-0147 today": "😀 Mail [EMAIL] or call [LOCAL_PHONE] today",
        "Your order 202-555-0147 has left": "Your order 202-555-0147 has left",
        "Dear Robin Vale, born 1 May 1980": "Dear [NAME], born [BIRTH_DATE]",
        "The Grand Canyon guide, published 1 May 1980": "The Grand Canyon guide, published 1 May 1980",
        "\ufeff+1 (202) 555-0147\ufeff and 10.0.0.1@example.org": "\ufeff[PHONE]\ufeff and [EMAIL]",
    }
    actual = find_personal_data(table(enumerate(cases)), model).collect()
    assert [row.redacted for row in actual] == list(cases.values())
    assert [span.kind for span in actual[-1].spans] == ["phone", "email", "ip"]


def test_precision_and_recall_on_held_out_examples(spark, model):
    examples = generate_synthetic_examples(spark, per_case=20, seed=1).collect()
    docs_df = spark.createDataFrame(
        [(n, row.text) for n, row in enumerate(examples)], "doc_id long, text string"
    )
    predictions = find_personal_data(docs_df, model).collect()
    outcomes = [
        (bool(row.spans), bool(examples[row.doc_id].spans)) for row in predictions
    ]
    true_positives = outcomes.count((True, True))
    assert (
        outcomes.count((True, False)) <= 0.05 * true_positives
        and outcomes.count((False, True)) <= 0.05 * true_positives
    )


def redacted(table, model, texts):
    return [
        row.redacted
        for row in find_personal_data(table(enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    ]


def test_context_before_list_applies_to_every_item(table, model):
    cases = {
        "phone: 2025550147, 2025550148, 2025550149": "phone: [LOCAL_PHONE], [LOCAL_PHONE], [LOCAL_PHONE]",
        "passport number K12345678 or K87654321": "passport number [NATIONAL_ID] or [NATIONAL_ID]",
        "order 202-555-0147, 202-555-0148": "order 202-555-0147, 202-555-0148",
        "order 202-555-0147, call 202-555-0148": "order 202-555-0147, call [LOCAL_PHONE]",
        "😀 call 2025550147 or else 2025550148": "😀 call [LOCAL_PHONE] or else [LOCAL_PHONE]",
        "phone: " + "2025550147; " * 3_000: "phone: " + "[LOCAL_PHONE]; " * 3_000,
    }
    assert redacted(table, model, cases) == list(cases.values())


# Hand-written sentences that the synthetic example generators do not produce. Braces mark PII spans.
ANNOTATED_SAMPLES = """
Hi, you can reach our night nurse at {415-555-0132} or {415-555-0133} after six.
Cell: {(312) 555-0188}
If nobody answers, my mobile number is {6175550119}.
Fax your forms to {212.555.0170} by Friday.
Emergency contact {020 7946 0958}
Her social security number is {912-34-5678}, please keep it safe.
Passport no. {X1234567} expires next spring.
National insurance: {QQ123456C}
Taxpayer identification {987654321}
Refunds go to account {GB82 WEST 1234 5698 7654 32}.
Bitte überweisen auf {DE89370400440532013000}
The suspicious login came from {2001:db8:85a3::8a2e:370:7334} last night.
Contact: {robin [at] example [dot] org}
Drop a line to {sam.vale at example dot com} any time.
She was born in Leeds on {14 March 1962}.
Birthdate {03/07/1988}
Geboren am {2.11.1975} in Kiel
We have lived at {48 Willow Creek Drive} since the flood.
Please ship the parcel to {7 Elm Avenue} instead.
Billing address: {1200 Harbor View Road}
Yours sincerely, {Morgan Ashworth}
Mrs. {Ottoline Brandt} will see you now.
Name: {Jun Watanabe}
The letter was signed by {Ada Quill} and {Ben Marsh}.
Patient {Rosa Maria Delgado} was discharged.
Invoice 415-555-0132 is overdue.
Build 20240117 fixed the crash.
The file is 987654321 bytes long.
Version 2.11.1975 was never released.
The treaty was published on 14 March 1962.
The train leaves at 10:45:30 sharp.
We crossed the Golden Gate at dawn.
The museum at 48 Willow Creek Drive opens late.
Serial number X1234567 is on the back.
They study at Northern Plains University.
""".strip().splitlines()


def test_recall_and_precision_on_hand_written_sentences(table, model):
    outputs = redacted(
        table, model, [re.sub("[{}]", "", line) for line in ANNOTATED_SAMPLES]
    )
    pii_values = [
        (value, output)
        for line, output in zip(ANNOTATED_SAMPLES, outputs)
        for value in re.findall("{(.*?)}", line)
    ]
    false_negatives = [value for value, output in pii_values if value in output]
    false_positives = [
        output
        for line, output in zip(ANNOTATED_SAMPLES, outputs)
        if "{" not in line and output != line
    ]
    assert (
        len(false_negatives) <= 0.1 * len(pii_values) and len(false_positives) <= 1
    ), (false_negatives, false_positives)


@pytest.mark.parametrize(
    "spans", [[], [None], [[(0, 99)]]], ids=["none", "all harmless", "all personal"]
)
def test_empty_or_single_class_training_set_produces_constant_model(
    spark, table, spans
):
    expected_phone = "[LOCAL_PHONE]" if any(spans) else "202-555-0147"
    schema = "text string, spans array<struct<start: int, end: int>>"
    model = fit_span_model(
        spark.createDataFrame(
            [("call 202-555-0100", row_spans) for row_spans in spans], schema
        )
    )
    assert redacted(table, model, ["a@b.c, order 202-555-0147"]) == [
        f"[EMAIL], order {expected_phone}"
    ]


def test_handles_edge_case_rows_and_long_repetitive_texts(table, model):
    rows = [(1, None), (2, ""), (None, "a@b.c"), (3, "a@b.c"), (3, "a@b.c")]
    rows += [(4, "1 " * 100_000), (5, "a@b.c " * 20_000)]
    rows.append(
        (6, "x" * 300_000 + " @ 7" + "7" * 300_000 + " q@" + "r." * 50_000 + "s")
    )
    actual = (
        find_personal_data(table(rows), model)
        .select("doc_id", size("spans"), length("redacted"))
        .collect()
    )
    assert [row[:2] for row in actual] == [
        (1, 0),
        (2, 0),
        (None, 1),
        (3, 1),
        (3, 1),
        (4, 0),
        (5, 20_000),
        (6, 1),
    ]
    assert actual[0][2] == 0 and actual[6][2] == len("[EMAIL] ") * 20_000
    assert find_personal_data(table([]), model).count() == 0


def test_boosted_trees_learn_feature_interaction_and_sql_margins_match(spark):
    features = np.random.default_rng(0).integers(0, 5, (400, 3)).astype(float)
    labels = (features[:, 0] > 1) ^ (features[:, 1] > 2)
    trees = BoostedTrees.fit(features[:300], labels[:300])
    assert ((trees.margins(features[300:]) > 0) == labels[300:]).all()
    sql_margins = (
        spark.createDataFrame(zip(features.tolist()), "x array<double>")
        .selectExpr(trees.sql("x"))
        .collect()
    )
    assert np.ravel(sql_margins) == pytest.approx(trees.margins(features))
