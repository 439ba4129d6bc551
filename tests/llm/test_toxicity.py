"""Tests for toxicity scoring and training. All insults and surrounding texts are synthetic."""

import random
import string
import zlib
from statistics import fmean

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starforge.llm import queries, toxicity_training
from starforge.llm.lexicon import FuzzyLexicon, allowed_edits
from starforge.llm.toxicity import ToxicityModel, score_toxicity
from starforge.llm.toxicity_training import fit_toxicity_model
from starforge.sources.tables import read_table, create_small_df
from tests.llm.corpora import documents, prose, read_stored_rows, with_clashing_columns

LETTERS = st.text("abé", max_size=11)
LABELS_SCHEMA = "doc_id bigint, toxic int"


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def score_texts(spark, model, texts):
    scored_df = score_toxicity(documents(spark, enumerate(texts)), model)
    return [row.score for row in scored_df.orderBy("doc_id").collect()]


@given(
    st.sets(st.tuples(LETTERS.filter(len), st.sampled_from(["", "*"]))),
    st.lists(LETTERS),
)
def test_fuzzy_lexicon_matches_brute_force(term_parts, words):
    lexicon = FuzzyLexicon(stem + wildcard for stem, wildcard in term_parts)
    for word in words:
        candidates = (
            (edit_distance(stem, word[:length]), stem + wildcard)
            for stem, wildcard in term_parts
            for length in (range(len(word)) if wildcard else [len(word)])
        )
        matches = [
            (edits, term) for edits, term in candidates if edits <= allowed_edits(term)
        ]
        assert lexicon.match(word) == min(matches, default=None)


def test_flags_misspelled_insults_but_not_quotations(spark):
    model = ToxicityModel.from_terms(
        ["nitwit", "blockhead*", "loser"], ordinary=["closer"]
    )
    toxic_texts = [
        "What a NITWIT.",
        "you n1twit",
        "such a nit*it",
        "those blokhaads again",
        'A stray " mark, nitwit\nand another " below',
        "I said you nitwit",
        "filler " * 100_000 + "you nitwit",
    ]
    clean_texts = [
        'The sign read "go home, you nitwit" in red.',
        "The word nitwit is a century old.",
        "Come closer.",
        "",
        None,
    ]
    scores = score_texts(
        spark, ToxicityModel.from_json(model.to_json()), toxic_texts + clean_texts
    )
    assert [score >= 0.5 for score in scores] == [True] * len(toxic_texts) + [
        False
    ] * len(clean_texts)
    assert 0 < scores[-1] == scores[-2] == scores[-3] < scores[-4]


def test_training_learns_toxic_terms_without_overfitting_to_duplicates(spark):
    rng = random.Random(0)
    insults = [
        "zorbish",
        "quaggle",
        *(f"vexnar{suffix}" for suffix in ("ok", "ilia", "umtu", "essen")),
    ]
    texts = [f"{prose(rng, 40)} quaggly" for _ in range(150)]
    texts += [f"{prose(rng, 40)} {' '.join(rng.sample(insults, 2))}" for _ in range(40)]
    texts += ["weather report zorbish"] * 30
    labels = [(doc_id, int(doc_id >= 150)) for doc_id in range(len(texts))]
    labels += [(None, 1), (3, None), (9999, 1), labels[160]]
    docs_df = with_clashing_columns(
        documents(spark, [*enumerate(texts), (None, None), (4, None)])
    )

    model = fit_toxicity_model(docs_df, create_small_df(spark, labels, LABELS_SCHEMA))

    eval_texts = [
        "zorbish quaggle",
        "zorbbish vexnarine",
        "weather report",
        "quaggly quaggly",
    ]
    assert [score >= 0.5 for score in score_texts(spark, model, eval_texts)] == [
        True,
        True,
        False,
        False,
    ]


def fit_model(spark, toxic_texts, clean_texts):
    texts = [*toxic_texts, *clean_texts]
    labels = [(doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(len(texts))]
    docs_df = documents(spark, enumerate(texts))
    return fit_toxicity_model(docs_df, create_small_df(spark, labels, LABELS_SCHEMA))


def test_long_near_duplicates_do_not_displace_other_toxic_terms(spark):
    # Synthetic text of random letters that yields 6,300 words and stems.
    rng = random.Random(0)
    long_text = " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=10)) for _ in range(900)
    )
    insults = ["zorbish", "quaggle", "vexnarok"]
    toxic_texts = [f"{long_text} {i}" for i in range(300)]
    toxic_texts += [f"{prose(rng, 20)} {insult}" for insult in insults * 10]

    model = fit_model(spark, toxic_texts, [prose(rng, 40) for _ in range(600)])

    assert set(insults) <= model.strengths.keys()
    assert min(score_texts(spark, model, insults)) >= 0.5


def test_lexicon_is_independent_of_terms_per_pass(spark, monkeypatch):
    rng = random.Random(1)
    insults = [
        "zorbish",
        "quaggle",
        "mulp",
        *(f"vexnar{suffix}" for suffix in ("ok", "ilia", "umtu")),
    ]
    toxic_texts = [
        f"{prose(rng, 20)} {' '.join(rng.sample(insults, 2))}" for _ in range(40)
    ]
    clean_texts = [prose(rng, 40) for _ in range(150)]
    single_pass_model = fit_model(spark, toxic_texts, clean_texts)
    monkeypatch.setattr(toxicity_training, "TERMS_PER_PASS", 3)
    assert list(fit_model(spark, toxic_texts, clean_texts).strengths) == list(
        single_pass_model.strengths
    )
    assert len(single_pass_model.strengths) > 3


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(1, 1), (2, 0)]])
def test_falls_back_to_seed_terms_with_too_few_labels(spark, labels):
    docs_df = documents(spark, [(1, "one"), (2, "two")])
    model = fit_toxicity_model(
        docs_df, create_small_df(spark, labels, LABELS_SCHEMA), ["nitwit"]
    )
    assert list(model.strengths) == ["nitwit"]


def test_handles_empty_input_duplicates_and_column_name_collisions(spark):
    model = ToxicityModel.from_terms(["nitwit"])
    assert score_toxicity(documents(spark, []), model).collect() == []
    docs_df = with_clashing_columns(documents(spark, [(None, "nitwit")] * 2))
    first, second = score_toxicity(docs_df, model).collect()
    assert first == second
    assert ([hit.term for hit in first.hits], first.toxic) == (["nitwit"], "toxic")


def test_query_has_high_precision_and_recall_on_held_out_labels(spark, large_dir):
    labels = read_stored_rows(large_dir, "labels", "doc_id", "toxic", "quality")
    rows = queries.toxicity_scores(spark, large_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    predictions = {row.doc_id: row.predicted for row in rows if row.held_out}
    eval_rows = [
        (predictions[doc_id], *label)
        for doc_id, *label in labels
        if doc_id in predictions
    ]

    assert fmean(toxic for flagged, toxic, _ in eval_rows if flagged) > 0.95
    assert (
        fmean(flagged for flagged, toxic, quality in eval_rows if toxic and quality)
        > 0.95
    )
    # Overall recall is lower: some low-quality documents labelled toxic contain no abusive words.
    assert fmean(flagged for flagged, toxic, _ in eval_rows if toxic) > 0.9


def test_held_out_labels_do_not_leak_into_training(spark, medium_dir, tmp_path):
    flipped_label = F.expr("if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic)")
    labels_df = read_table(spark, medium_dir, "labels").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    docs_df = read_table(spark, medium_dir, "documents")
    assert queries.train_toxicity_model(
        docs_df, str(tmp_path)
    ) == queries.train_toxicity_model(docs_df, medium_dir)
