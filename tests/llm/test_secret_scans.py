"""All credentials in these tests are fake and grant no access."""

import time

import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import col, concat, count

from caretally.llm.secret_scans.examples import generate_synthetic_findings
from caretally.llm.secret_scans.features import CODE_WORDS, find_candidates, measures
from caretally.llm.secret_scans.scanning import (
    build_corpus_dictionary,
    fit_secret_model,
    scan_for_secrets,
)

FILES_SCHEMA = "doc_id long, path string, text string"
HEX_TOKEN = "9f3c1be07a5d48e2b6c07d1a93e45f28c1b0d7a6"


@pytest.fixture(scope="module")
def model(spark):
    return fit_secret_model(generate_synthetic_findings(spark, CODE_WORDS), CODE_WORDS)


def test_candidates_include_assigned_values_and_long_tokens():
    text = f'aws_secret_access_key=hunter22 url: "https://a.org/b" x = 1 {HEX_TOKEN}== é{HEX_TOKEN}'
    assert [text[start:end] for start, end in find_candidates(text)] == [
        "hunter22",
        f"{HEX_TOKEN}==",
    ]


def test_features_include_length_coverage_and_char_class_transitions():
    length, _, coverage, _, transition_rate, *_ = measures("getUser9", CODE_WORDS)
    assert (length, coverage, transition_rate) == (8, 7 / 8, 3 / 8)


def test_classification_depends_on_context_and_path(table, model):
    cases = [
        ("app/config.py", f'😀 token = "{HEX_TOKEN}"', True),
        ("app/config.py", f"fixed in commit {HEX_TOKEN}", False),
        ("tests/fixtures/auth.py", f'token = "{HEX_TOKEN}"', False),
        ("app/config.py", 'token = "your_api_key_here"', False),
        ("app/config.py", "use DefaultSessionManagerFactory here", False),
        (None, "the key AKIA" + "Q7ZM2XKD5RTW3YBN" + " leaked", True),
    ]
    findings = scan_for_secrets(
        table([(n, *case[:2]) for n, case in enumerate(cases)], FILES_SCHEMA), model
    ).collect()
    assert [row.is_secret for row in findings] == [case[2] for case in cases]
    assert all(
        cases[row.doc_id][1][row.start : row.end] == row.value for row in findings
    )


def test_scan_succeeds_after_observation_in_same_session(spark, table, model):
    spark.range(1).observe(Observation(), count("*")).collect()
    (finding,) = scan_for_secrets(
        table([(1, "app/config.py", f'token = "{HEX_TOKEN}"')], FILES_SCHEMA), model
    ).collect()
    assert finding.is_secret


def test_classifies_held_out_findings_accurately(spark, model):
    held_out_df = generate_synthetic_findings(spark, CODE_WORDS, per_case=40, seed=1)
    docs_df = held_out_df.withColumns(
        {"doc_id": col("is_secret"), "text": concat("before", "value", "after")}
    )
    flagged_counts = dict(
        scan_for_secrets(docs_df, model)
        .where("is_secret")
        .groupBy("doc_id")
        .count()
        .collect()
    )
    assert (
        flagged_counts[1] >= 0.95 * held_out_df.where("is_secret").count()
        and flagged_counts.get(0, 0) <= 0.05 * flagged_counts[1]
    )


# Hand-written lines that the synthetic generators do not produce. Guillemets delimit the secrets.
ANNOTATED_SAMPLES = r"""
password = "«Tr0ub;4dor,&3x»"
password = "«k9 Zq!x 7Lm#p»"
<password>«Xk29fjq8Lm»</password>
password = "«Xk29fjq8:Lm3p»"
export PGPASSWORD=«w7Rt;Qz:p04=x»
Server=db1;User=sa;Password=«Gl4cier!92»;Encrypt=true
  smtp_pass: '«it\'s9Kq2v»'
'secret' => '«c81d4e2ebcf211e6869b7df92533d2db»',
apiToken := "«Zk3mQ9vT1xLp8RwB»"
curl -H "Authorization: Bearer «pQ4nV8sK2mD7xT1zW5bH9cR3»" localhost
Login is admin and the password is «Sunflower77!», do not share it.
pwd=«x7#Kq»
{"client_secret": "«f3A9-kk2L_0pZx~71mQe»"}
note = "rotate «ghp_u8Jd02LmQp5ZxVb7Nc4Rt1Yw9Ke3Hs6Ga0Fi» soon"
if (password === "«n0t;4 U2!»") {
db.password=«m0nk3yBus1n3ss»
GET /feed?token=«b7e19c44d02f4a6b9e31»&page=2
password = os.environ["DB_PASSWORD"]
password = request.form.get("password")
<password>${DB_PASSWORD}</password>
"password": "Please enter your password"
token = None
Password: required
sha256 = "9f3c1be07a5d48e2b6c07d1a93e45f28c1b0d7a69f3c1be07a5d48e2b6c07d1a"
<title>Donaudampfschifffahrt</title>
class="navigation-menu-item"
""".strip().splitlines()


def test_extracts_and_classifies_full_values_in_annotated_samples(table, model):
    texts = [line.replace("«", "").replace("»", "") for line in ANNOTATED_SAMPLES]
    secret_spans = {
        (n, line.index("«"), line.index("»") - 1)
        for n, line in enumerate(ANNOTATED_SAMPLES)
        if "«" in line
    }
    findings = scan_for_secrets(
        table(
            [(n, "app/settings", text) for n, text in enumerate(texts)], FILES_SCHEMA
        ),
        model,
    ).collect()
    predictions = {(row.doc_id, row.start, row.end): row.is_secret for row in findings}
    assert secret_spans <= predictions.keys() and all(
        predictions[span] for span in sorted(secret_spans)[:4]
    )
    false_negatives = [texts[span[0]] for span in secret_spans if not predictions[span]]
    false_positives = [
        texts[n]
        for (n, *_), is_secret in predictions.items()
        if is_secret and "«" not in ANNOTATED_SAMPLES[n]
    ]
    assert (
        len(false_negatives) <= 0.1 * len(secret_spans) and len(false_positives) <= 1
    ), (false_negatives, false_positives)


def test_candidate_search_is_linear_on_repeated_assignments_and_unclosed_quotes():
    for fragment in ("a=", "pwd=", "key://", "x='\\", ">", "a.b&"):
        start_time = time.thread_time()
        find_candidates(f"token={fragment * 20_000}")
        assert time.thread_time() - start_time < 5


@pytest.mark.parametrize(
    ("labels", "probability"),
    [([], 1.0), ([None], 1.0), ([False], 0.0), ([True, True], 1.0)],
)
def test_empty_or_single_class_training_data_yields_constant_model(
    table, labels, probability
):
    schema = "value string, before string, after string, path string, is_secret boolean"
    model = fit_secret_model(
        table([(HEX_TOKEN, None, "", "a", label) for label in labels], schema),
        CODE_WORDS,
    )
    assert scan_for_secrets(table([(1, "a", HEX_TOKEN)], FILES_SCHEMA), model).first()[
        -2:
    ] == (probability, bool(probability))


def test_scan_handles_null_empty_duplicate_and_large_rows(table, model):
    leak = f"password={HEX_TOKEN}"
    rows = [
        (1, "a", None),
        (2, "a", ""),
        (None, None, leak),
        (3, "a", leak),
        (3, "a", leak),
    ]
    secrets_df = scan_for_secrets(
        table([*rows, (4, "a", "word " * 200_000 + leak)], FILES_SCHEMA), model
    ).where("is_secret")
    assert [(row.doc_id, row.start) for row in secrets_df.collect()] == [
        (None, 9),
        (3, 9),
        (3, 9),
        (4, 1_000_009),
    ]
    assert scan_for_secrets(table([], FILES_SCHEMA), model).count() == 0


def test_dictionary_ranks_by_document_frequency_and_breaks_ties_alphabetically(table):
    docs_df = table([(1, "pear pear pear plum"), (2, "plum fig x1y Plum"), (3, None)])
    assert build_corpus_dictionary(docs_df, size=2) - CODE_WORDS == {"plum", "fig"}
