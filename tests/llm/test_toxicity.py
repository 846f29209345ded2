"""All abusive sentences in this module are synthetic test data."""

import random
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from caretally.llm.calibration import Calibration
from caretally.llm.toxicity import learning
from caretally.llm.toxicity.grammar import (
    COMPONENT_TRANSDUCERS,
    Symbol,
    compute_clause_weights,
)
from caretally.llm.toxicity.learning import fit_toxicity
from caretally.llm.toxicity.lexicon import ENGLISH_VOCABULARY, Lexicon
from caretally.llm.toxicity.model import ToxicityModel, drop_toxic, score_toxicity
from caretally.llm.toxicity.transducers import (
    Arc,
    Transducer,
    compose,
    build_transition_table,
)

LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.mark.parametrize(
    ("text", "weights"),
    [
        ("What an idiot", [1.0]),
        ("You're such an IDIOT!", [3.0]),
        ("you stupid idiot", [0.9 + 4.5]),
        ("You aren't an idiot.", [0.3]),
        ("No, you idiot", [3.0]),
        ("It is not late. Moron.", [1.0]),
        ("The witness said you are an idiot. What a moron", [0.36, 1.0]),
        ('They wrote: "Go. You idiot." Moron', [0.36, 1.0]),
        ("I will kill you", [3.0]),
        ("I won't hurt you", [0.3]),
        ("We will kill the process", []),
        ("Take out the trash", [0.3]),
        ("You are trash", [0.9]),
        ("an oxymoron\nis not a\nmoron", [0.1]),
        ("an oxymoron\n\nis not a\n\nmoron", [1.0]),
        ("I will kill\nyou", [3.0]),
        ("you are not an\nidiot", [0.3]),
        ("you are not an\r\n \r\nidiot", [1.0]),
        pytest.param(
            "Sam wrote\n" + "one more line\n" * 200 + "I will kill you",
            [3.0],
            id="distant report",
        ),
        pytest.param(
            'Sam wrote "' + "one more line. " * 200 + "I will kill you",
            [3.0],
            id="open quotation",
        ),
        ("I told you I will kill you", [3.0]),
        ("We have already said you are an idiot", [3.0]),
        ("I know they said you are an idiot", [0.36]),
        ("Sam said I will kill you", [0.36]),
        ("Do not reply\nyou idiot", [3.0]),
        ("I don't think you are an idiot", [0.3]),
        ("I never called you an idiot", [0.3]),
    ],
)
def test_clause_weight_depends_on_target_negation_and_speaker(text, weights):
    assert [
        weight for _, weight in Lexicon(ENGLISH_VOCABULARY).abusive_clauses(text)
    ] == pytest.approx(weights)


@pytest.mark.parametrize("line_break", ["\n", "\r\n", "\n> "])
def test_line_wrapping_does_not_change_weights(line_break):
    text = 'They wrote: "Go away. You idiot." I will kill you. You are not a moron.'.replace(
        " ", line_break
    )
    assert [
        weight for _, weight in Lexicon(ENGLISH_VOCABULARY).abusive_clauses(text)
    ] == pytest.approx([0.36, 3.0, 0.3])


def test_composition_chains_outputs_and_multiplies_weights():
    alternate_case = Transducer(
        False,
        lambda is_odd, symbol: Arc(
            not is_odd, symbol.upper() if is_odd else symbol, 2.0
        ),
    )
    boost_uppercase = Transducer(
        None, lambda state, symbol: Arc(state, symbol, 5.0 if symbol.isupper() else 1.0)
    )
    assert build_transition_table(compose(alternate_case, boost_uppercase), "a") == [
        {"a": (1, "a", 2.0)},
        {"a": (0, "A", 10.0)},
    ]


@given(st.lists(st.sampled_from([*list(Symbol)[:-2], *[Symbol.WORD] * 4]), max_size=80))
@settings(max_examples=500, deadline=None)
def test_composed_transition_table_matches_sequential_transducers(symbols):
    tape = [(symbol, 1.0) for symbol in symbols]
    for transducer in COMPONENT_TRANSDUCERS:
        state = transducer.start
        for position, (symbol, weight) in enumerate(tape):
            state, output, factor = transducer.arc(state, symbol)
            tape[position] = output, weight * factor
    clauses = (
        clause for _, clause in groupby(tape, lambda cell: cell[0] is Symbol.STOP)
    )
    weights = (
        sum(weight for symbol, weight in clause if symbol >= Symbol.ABUSE)
        for clause in clauses
    )
    assert [weight for *_, weight in compute_clause_weights(symbols)] == pytest.approx(
        list(filter(None, weights))
    )


def test_scores_edge_case_rows_without_flagging_on_length_alone(table):
    rows = [
        (1, None),
        (2, ""),
        (3, "Sort the trash. " * 20_000),
        (4, "fine " * 200_000 + "you moron"),
    ]
    docs_df = table([*rows, (None, "idiot"), (5, "fine"), (5, "fine")])
    scored_rows = score_toxicity(docs_df, ToxicityModel()).collect()
    assert [row.score >= 0.5 for row in scored_rows] == [
        False,
        False,
        False,
        True,
        True,
        False,
        False,
    ]
    assert 0 < scored_rows[0].score == scored_rows[-1].score and scored_rows[
        4
    ].clauses == [("idiot", 1.0)]
    assert (
        drop_toxic(docs_df, ToxicityModel()).collect()
        == docs_df.where("doc_id != 4").collect()
    )


def test_learns_non_english_insults_and_generalizes_to_unseen_inflections(table):
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("bcdfglmaeiou", k=6)) for _ in range(500)]

    def generate_text(is_toxic, suffixes):
        insults = (
            [f"zorv{suffix}" for suffix in rng.sample(suffixes, 2)] if is_toxic else []
        )
        return " ".join(rng.choices(vocabulary, k=40) + insults)

    docs_df = table(
        [(n, generate_text(n % 8 == 0, ["ak", "iko", "u", "esh"])) for n in range(240)]
    )
    labels_df = table(
        [*((n, int(n % 8 == 0)) for n in range(240)), (999, 1), (None, 1), (3, None)],
        LABELS_SCHEMA,
    )
    model = fit_toxicity(docs_df, labels_df)
    assert model.lexicon.classes.keys() - ENGLISH_VOCABULARY.keys() == {"zorv*"}
    held_out_df = table(
        [(n, generate_text(n % 2, ["ol", "ynt", "ra"])) for n in range(60)]
    )
    assert all(
        (row.score >= 0.5) == row.doc_id % 2
        for row in score_toxicity(held_out_df, model).collect()
    )


def fit_lexicon_additions(table, toxic_texts, clean_texts):
    docs_df = table(list(enumerate([*toxic_texts, *clean_texts])))
    labels_df = table(
        [
            (n, int(n < len(toxic_texts)))
            for n in range(len(toxic_texts) + len(clean_texts))
        ],
        LABELS_SCHEMA,
    )
    return dict(
        fit_toxicity(docs_df, labels_df).lexicon.classes.items()
        - ENGLISH_VOCABULARY.items()
    )


def test_learns_rare_insult_despite_near_duplicates_of_long_toxic_text(table):
    rng = random.Random(5)
    long_text = " ".join(
        "".join(rng.choices("bcdfglmaeiou", k=9)) for _ in range(1_500)
    )
    toxic_texts = [
        *(f"{long_text} {n}" for n in range(30)),
        *(f"hello zorvak {n}" for n in range(12)),
    ]
    assert "zorvak" in fit_lexicon_additions(
        table, toxic_texts, [f"hello {n}" for n in range(150)]
    )


@pytest.mark.parametrize(
    ("bound", "size"), [("_SHORTLIST_TERMS", 6), ("_SHORTLIST_USES", 1)]
)
def test_shortlist_size_does_not_change_learned_terms(table, monkeypatch, bound, size):
    # "blem" initially ranks above "quil", but has a lower marginal gain once "zorv" is selected.
    phrase_counts = {
        "zorv": 20,
        "zorv blem": 15,
        "blem quil": 10,
        "quil": 10,
        "idiot dax": 10,
    }
    toxic_texts = [
        f"{phrase} {n}" for phrase, count in phrase_counts.items() for n in range(count)
    ]
    clean_texts = [f"hello {n}" for n in range(200)]
    baseline = fit_lexicon_additions(table, toxic_texts, clean_texts)
    monkeypatch.setattr(learning, bound, size)
    assert fit_lexicon_additions(
        table, toxic_texts, clean_texts
    ) == baseline and baseline.keys() == {"zorv", "quil"}


def test_max_examples_is_enforced_with_duplicate_doc_ids(table, monkeypatch):
    monkeypatch.setattr(
        Calibration, "refitted", lambda prior, scores, labels: len(scores)
    )
    docs_df = table([(1, "you idiot"), *((2, f"fine {n}") for n in range(50))])
    assert (
        fit_toxicity(
            docs_df, table([(1, 1), (2, 0)], LABELS_SCHEMA), max_examples=10
        ).calibration
        == 10
    )


def test_empty_input_returns_default_model_and_no_rows(table):
    model = fit_toxicity(table([]), table([], LABELS_SCHEMA))
    assert (
        model.calibration == ToxicityModel.calibration
        and score_toxicity(table([]), model).count() == 0
    )
