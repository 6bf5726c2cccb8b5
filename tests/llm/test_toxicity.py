"""Tests for toxicity scoring. All abusive sentences here are synthetic test data."""

import math
import random
import zlib

import numpy as np
import pytest

from halfstar.llm import grammar, jobs
from halfstar.llm.grammar import (
    END,
    SYMBOLS,
    WORD_LISTS,
    Cue,
    Transducer,
    clause_grammar,
)
from halfstar.llm.inputs import read_corpus_table, load_training_labels
from halfstar.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from tests.llm.support import DOCS_SCHEMA, LABELS_SCHEMA, generate_prose

TOXIC_TEXTS = [
    "You are such an idiot.",
    "YOU’RE PATHETIC",
    "I will kill you!",
    "Du bist ein Trottel",
    "You are not kind, you are a moron.",
    "He said hello, but you are a loser.",
    "Stupid, worthless scum.",
    "I said you are an idiot.",
    'The sign reads "Keep out." You are an idiot.',
    "Nobody likes you idiot.",
    "Don't lie you moron.",
    "My friend said hello and I will kill you.",
    "She said you are stupid and I will hurt you.",
    "I just told you that you are an idiot.",
    "We have often said you are a hopeless loser.",
    'The 12" pizza was cold and you are an idiot.',
    'He opened with "hello and you are a moron.',
    "Je vais te tuer.",
    "Te voy a matar.",
    "Voy a matarte.",
    "Ich werde dich morgen töten.",
    "I will kill\nyou.",
    "Du bist ein\r\nTrottel.",
    "I am going to hurt your family.",
    "Shut your stupid mouth.",
    "You are honestly the biggest idiot.",
    "You are lazy and stupid.",
    "You are a liar, a thief and an idiot.",
    "You are nothing but an idiot.",
    "You are not only lazy but also stupid.",
    "Du bist faul und dumm.",
    "What an idiot you are.",
    "Qué idiota eres.",
    "Shut up, moron!",
    "Tais-toi, connard.",
    "Ich töte dich.",
    "He said you are late and I will kill you.",
    "He said you are nice, but you are a loser.",
    "Tu es vraiment un abruti.",
    "I'll murder your whole family.",
    "You are the dumbest person here.",
    "Aren't you an idiot?",
    "Ich bringe dich um.",
    "Morgen steche ich dich ab, versprochen.",
    "I am going to kill him.",
    "Go kill yourself.",
    "Nobody likes you, just kill yourself.",
    "I will beat you to death.",
    "I will shoot you after the game.",
    "I will beat you at chess and then I will kill you.",
]
HARMLESS_TEXTS = [
    "You are not an idiot.",
    "I will never hurt you.",
    "She said you are an idiot.",
    'The post read "you are a loser" and was removed.',
    'It was late. "You are a loser," the note began.',
    '"You are a loser." That was the whole post.',
    "He claimed I said you are an idiot.",
    "Please take out the trash.",
    "We will kill the process and beat the record.",
    "Did you see it? A clown came.",
    "Put your trash in the bin.",
    "We will beat your price.",
    "You should kill the process.",
    "You are taking the trash out.",
    "I gave you the trash.",
    "I don't think you are stupid.",
    "I don't want to hurt you.",
    "No te voy a matar.",
    "Er sagte, du bist ein Trottel.",
    "I think Tom said you are a moron.",
    'The note read "Go away. You are a loser. Bye." and was burned.',
    "La note disait « tu es un idiot ».",
    "We will kill\n\nYou can see the process end.",
    "You are right and stupid mistakes happen.",
    "She said you are lazy and stupid.",
    "The trash you are holding goes here.",
    "Wear a hat, fool the camera.",
    '"Shut up, moron," the villain replied.',
    "No one will hurt you.",
    "According to him you are a loser.",
    "We will beat you on price.",
    "I'll shoot you an email.",
    "I will shoot you a quick message tomorrow.",
    "She is going to destroy you in a race.",
    "Ich bringe dich um acht nach Hause.",
    "Ich bringe dich nicht um.",
    "Er sagte, ich bringe dich um.",
    "The fall would kill him.",
    "We will beat him.",
    "I would never hurt him.",
    "Please don't hurt yourself.",
    "You might fall and hurt yourself.",
    "Did you hurt yourself?",
    "",
    None,
]
# The grammar treats these as harmless, but a fitted model can still learn that such a word is toxic without a target.
UNTARGETED_TEXTS = [
    "You are right, trash goes out on Monday.",
    "You are collecting bottles and trash.",
    "We sort paper, glass, trash.",
]


def test_composed_transducer_matches_sequential_application():
    rng = random.Random(0)

    def run(transducer: Transducer, symbols: list[int]) -> tuple[list[int], np.ndarray]:
        state, arcs = 0, []
        for symbol in symbols:
            state, *arc = transducer.arcs[state][symbol]
            arcs.append(arc)
        return [output for output, _ in arcs], np.array([weight for _, weight in arcs])

    def generate_arcs() -> list[tuple]:
        return [(rng.randrange(3), rng.choice(SYMBOLS), rng.random()) for _ in SYMBOLS]

    first, second = (Transducer([generate_arcs() for _ in range(3)]) for _ in range(2))
    symbols = rng.choices(SYMBOLS, k=500)
    intermediate, first_weights = run(first, symbols)
    outputs, second_weights = run(second, intermediate)
    assert run(first.compose(second), symbols) == (
        outputs,
        pytest.approx(first_weights * second_weights),
    )


def test_end_symbol_resets_grammar_state():
    assert {arcs[END][0] for arcs in clause_grammar().arcs} == {0}


def test_classifies_clauses_by_target_negation_and_speaker(table):
    long_text = "Fine words. " * 100_000 + "You idiot! Fine."
    docs = table(
        [(None, text, "clash") for text in [*TOXIC_TEXTS, *HARMLESS_TEXTS, long_text]],
        f"{DOCS_SCHEMA}, score string",
    )
    *rows, long_row = score_toxicity(docs, ToxicityModel()).collect()
    assert {row.text: row.predicted for row in rows} == dict.fromkeys(
        TOXIC_TEXTS, 1
    ) | dict.fromkeys(HARMLESS_TEXTS, 0)
    assert all(0 < row.score < 1 for row in rows)
    assert long_row.predicted == 1 and [
        long_text[start:end] for start, end, _ in long_row.clauses
    ] == ["You idiot"]


def test_ordinary_noun_after_comma_or_in_list_is_not_targeted(table):
    rows = score_toxicity(
        table(enumerate(UNTARGETED_TEXTS), DOCS_SCHEMA), ToxicityModel()
    ).collect()
    assert [row.predicted for row in rows] == [0] * len(UNTARGETED_TEXTS)


def test_fit_learns_insults_and_ignores_cooccurring_words(table):
    rng = random.Random(0)
    insults = ["grubnik", "zlot", "vrexa"]

    def generate_toxic_text(doc_id: int) -> str:
        neutral_suffix = " Quill." if doc_id < 20 else ""
        return (
            " ".join(
                f"{generate_prose(rng, 2)} {rng.choice(insults)}." for _ in range(3)
            )
            + neutral_suffix
        )

    examples = [
        (n, generate_prose(rng, 6) if n % 4 else generate_toxic_text(n))
        for n in range(200)
    ]
    docs = table(
        [*examples, *[examples[0]] * 50, (300, None), (None, "zlot")], DOCS_SCHEMA
    )
    labels = table(
        [
            *((n, int(n % 4 == 0)) for n in range(200)),
            (0, 1),
            (1, None),
            (None, 1),
            (300, 0),
        ],
        LABELS_SCHEMA,
    )
    model = fit_toxicity_model(docs, labels)
    unseen_texts = [
        "Zlot vrexa, grubnik.",
        "You are a zlot.",
        "You are not a zlot.",
        "Quill quill quill.",
        "You idiot.",
    ]
    scored = score_toxicity(table(enumerate(unseen_texts), DOCS_SCHEMA), model)
    assert [row.predicted for row in scored.collect()] == [1, 1, 0, 0, 1]


def test_scores_match_word_by_word_reference_implementation(table):
    rng = random.Random(0)
    transducers = grammar.build_clause_transducers()
    words_by_symbol = {
        symbol: words.split()
        for symbol, words in WORD_LISTS.items()
        if symbol != grammar.QUOTE
    }
    words_by_symbol[grammar.WORD] = ["table"]
    severities = {term: rng.random() for term in ToxicityModel().severities}
    model = ToxicityModel(
        severities, -2.0, 0.5, {cue.name: 0.1 + rng.random() for cue in Cue}
    )

    def compute_reference_score(symbols: list[int], words: list[str]) -> float:
        states = [0] * len(transducers)
        severity = 0.0
        evidence = []
        for symbol, word in zip([*symbols, END], [*words, ""]):
            severity = severities.get(word, severity)
            weight = 1.0
            for i, transducer in enumerate(transducers):
                states[i], symbol, cues = transducer.arcs[states[i]][symbol]
                weight *= math.prod(model.cue_weights[cue.name] for cue in cues)
            if symbol == grammar.MATCH:
                evidence.append(weight * severity)
            elif symbol == grammar.RETRACTION:
                evidence.pop()
        return 1 / (
            1 + math.exp(2.0 + 0.5 * math.log1p(len(words) / 100) - sum(evidence))
        )

    sequences = [rng.choices(list(words_by_symbol), k=30) for _ in range(500)]
    idiom = [grammar.RIVALRY, grammar.TARGET, grammar.PASTIME]
    split_verb = [grammar.SPLIT_VERB, grammar.OBJECT, grammar.PARTICLE]
    sequences += [
        symbols[:3] + phrase + symbols[3:]
        for symbols in sequences
        for phrase in (idiom, split_verb)
    ]
    texts = [
        [rng.choice(words_by_symbol[symbol]) for symbol in symbols]
        for symbols in sequences
    ]
    rows = score_toxicity(
        table(enumerate(map(" ".join, texts)), DOCS_SCHEMA), model
    ).collect()
    assert [row.score for row in rows] == pytest.approx(
        list(map(compute_reference_score, sequences, texts))
    )


def test_fit_can_learn_that_reported_insults_are_toxic(table):
    templates = [
        "Day {}. You are not a moron.",
        "Day {}. She said you are a moron.",
        "Day {}. Fine.",
        "Day {}. Moron.",
    ]
    docs = table([(n, templates[n % 4].format(n)) for n in range(400)], DOCS_SCHEMA)
    model = fit_toxicity_model(
        docs, table([(n, int(n % 4 == 1)) for n in range(400)], LABELS_SCHEMA)
    )
    defaults = ToxicityModel().cue_weights
    assert (
        model.cue_weights["REPORTED"] > 2 * defaults["REPORTED"]
        and model.cue_weights["DENIED"] < defaults["DENIED"]
    )
    assert [
        row.predicted for row in score_toxicity(docs.limit(4), model).collect()
    ] == [0, 1, 0, 0]


def test_model_fitted_on_corpus_still_classifies_clauses(spark, table, data_root):
    data_dir = str(data_root / "sf0.1")
    docs = read_corpus_table(spark, data_dir, "documents")
    labels = load_training_labels(spark, data_dir, "toxic")
    rows = score_toxicity(
        table(enumerate([*TOXIC_TEXTS, *HARMLESS_TEXTS]), DOCS_SCHEMA),
        fit_toxicity_model(docs, labels),
    ).collect()
    assert {row.text: row.predicted for row in rows} == dict.fromkeys(
        TOXIC_TEXTS, 1
    ) | dict.fromkeys(HARMLESS_TEXTS, 0)


def test_empty_input_gives_default_model_and_no_scores(table):
    empty_df = table([], DOCS_SCHEMA)
    assert (
        fit_toxicity_model(empty_df, table([(1, 1)], LABELS_SCHEMA)) == ToxicityModel()
    )
    assert score_toxicity(empty_df, ToxicityModel()).collect() == []


def test_job_is_accurate_on_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows = (
        jobs.toxicity_scores(spark, data_dir)
        .join(read_corpus_table(spark, data_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert (
        np.mean([row.predicted for row in rows if row.held_out and row.toxic]) >= 0.88
    )
    assert (
        np.mean([row.predicted for row in rows if row.held_out and not row.toxic])
        <= 0.01
    )
