"""Test the automata against brute-force edit distance, context rules on examples, and training on held-out labels.

All abusive text in this module is synthetic test data.
"""

import math
import re
import zlib
from random import Random
from statistics import mean

import pyarrow as pa
import pytest

from routeshift.llm import queries
from routeshift.llm.fuzzy_lexicon import MAX_TERM_LENGTH, FuzzyLexicon, allowed_edits
from routeshift.llm.toxicity import (
    EVIDENCE_WINDOW_SIZES,
    TermFinder,
    ToxicityModel,
    score_toxicity,
    train_toxicity_model,
)
from routeshift.llm.words import to_code_points
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    prose,
    with_extra_columns,
)
from tests.support import edits, make_df

TOY_MODEL = ToxicityModel(
    TermFinder(
        {"idiot": 1.0, "worthless": 1.0, "loser": 1.0, "scum": 1.0}, innocent=["closer"]
    )
)
LABELS_SCHEMA = "doc_id bigint, toxic int"


def test_automata_match_brute_force_search():
    rng = Random(1)
    lengths = [1, 3, 4, 5, 5, 6, 8, 9, 9, 10, 14, MAX_TERM_LENGTH] * 3
    terms = list(
        dict.fromkeys("".join(rng.choices("abé🚌", k=length)) for length in lengths)
    )
    terms += [term + "ab" for term in terms if 5 < len(term) < 12]
    words = ["", "a" * 200]
    for term in terms * 8:
        chars = list(term)
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(chars) + 1)
            chars[pos : pos + rng.randrange(2)] = rng.choices(
                "abéz", k=rng.randrange(2)
            )
        words.append("".join(chars))
    expected = []
    for word in words:
        candidates = [
            (edits(word, term), index)
            for index, term in enumerate(terms)
            if abs(len(word) - len(term)) < 3
        ]
        expected.append(
            min(
                (
                    pair
                    for pair in candidates
                    if pair[0] <= allowed_edits(terms[pair[1]])
                ),
                default=(-1, -1),
            )
        )
    assert {distance for distance, _ in expected} == {-1, 0, 1, 2}
    assert (
        list(zip(*FuzzyLexicon(terms).nearest(to_code_points(pa.array(words)))[::-1]))
        == expected
    )


def test_overlong_terms_match_exactly_and_edit_lengths_are_configurable():
    long_term = "x" * (MAX_TERM_LENGTH + 9)
    words = to_code_points(
        pa.array([long_term, long_term[1:], "rot", "worthles", "wrthles"])
    )
    assert FuzzyLexicon([long_term, "rat", "worthless"], edit_lengths=[3]).nearest(
        words
    )[0].tolist() == [0, -1, 1, 2, -1]


def test_score_matches_reference_implementation():
    rng = Random(5)
    terms = TOY_MODEL.finder.terms
    rules = TOY_MODEL.finder.rules
    vocabulary = [
        *terms,
        "idiott",
        "wrthles",
        "closer",
        "you",
        "said",
        '"loser"',
        *["calm"] * 150,
    ]
    texts = [rng.choices(vocabulary, k=rng.randrange(900)) for _ in range(30)]
    expected = []
    for words in texts:
        weights = [0.0] * len(words)
        for pos, word in (
            (pos, word)
            for pos, word in enumerate(words)
            if word not in ("calm", "closer")
        ):
            distance, term = min((edits(word.strip('"'), term), term) for term in terms)
            context_words = words[max(pos - rules.window, 0) : pos + rules.window + 1]
            quoted = word.startswith('"')
            context_weight = rules.quoted**quoted * rules.reported ** (
                "said" in context_words
            )
            context_weight *= (
                rules.addressed if context_weight == 1 and "you" in context_words else 1
            )
            weights[pos] = (
                (distance <= allowed_edits(term))
                * rules.misspelled**distance
                * context_weight
            )
        max_window_sums = (
            max(
                (sum(weights[pos : pos + size]) for pos in range(len(words))), default=0
            )
            for size in EVIDENCE_WINDOW_SIZES
        )
        expected.append(
            1 / (1 + math.exp(4 - 4 * sum(map(math.log1p, max_window_sums))))
        )
    assert TOY_MODEL.score(pa.array(map(" ".join, texts)))["score"] == pytest.approx(
        expected
    )


@pytest.mark.parametrize(
    ("text", "abusive"),
    [
        ("You are an IDIOT.", True),
        ("you idi0t", True),
        ("what a w0rthles, lozer", True),
        ('He wrote "fine work" on the board and left at noon. You idiot!', True),
        ('The 6" nail, you idiot, not the 4" one', True),
        ('The note read "you are an idiot" in red ink.', False),
        ("Il a lancé « idiot » en partant.", False),
        ("> you idiot\nPlease keep this thread civil.", False),
        ("The word idiot comes from Greek.", False),
        ("Come closer, you", False),
        ("You sum it up and scan it", False),
    ],
)
def test_flags_misspelled_abuse_but_not_quotations(text, abusive):
    batch = pa.array(['you said "', text, '" said you'])
    assert (TOY_MODEL.score(batch)["score"][1] >= 0.7) == abusive


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("you,ID!OT!", [("ID!OT", "idiot", 1)]),
        (
            "w*rthl*ss l*ser, scuum",
            [
                ("w*rthl*ss", "worthless", 2),
                ("l*ser", "loser", 1),
                ("scuum", "scum", 1),
            ],
        ),
        ("worthle$s sc*m", [("worthle$s", "worthless", 1), ("sc*m", "scum", 1)]),
        (
            "idiot/loser, worthless-y",
            [
                ("idiot", "idiot", 0),
                ("loser", "loser", 0),
                ("worthless", "worthless", 0),
            ],
        ),
        ("ot, id ot id! ot id!", []),
    ],
)
def test_embedded_symbols_and_misspelled_short_terms_produce_one_hit_each(
    text, expected
):
    hits = TOY_MODEL.score(pa.array(["id!", text, "ot"]))["hits"][1].as_py()
    assert [
        (text[hit["start"] : hit["end"]], hit["term"], hit["distance"]) for hit in hits
    ] == expected


def test_training_allowlists_common_words_similar_to_short_terms(spark):
    rng = Random(4)
    texts = [
        f"{prose(rng, 20)} {word} {prose(rng, 20)}"
        for word in ["scum"] * 60 + ["sum scam s'cum"] * 400
    ]
    labels = make_df(
        spark,
        LABELS_SCHEMA,
        [(doc_id, int(doc_id < 60)) for doc_id in range(len(texts))],
    )
    model = train_toxicity_model(documents(spark, texts), labels, expected_terms=1)
    hits = model.score(pa.array(["sum scuum scam sc*m s'cum scm"]))["hits"][0].as_py()
    assert [hit["word"] for hit in hits] == ["scuum", "sc*m", "scm"]


def test_hit_offsets_in_edge_case_and_very_long_texts(spark):
    long_text = prose(Random(2), 700_000, "fr") + " Idiott!"
    docs = with_extra_columns(
        make_df(
            spark,
            DOCUMENTS_SCHEMA,
            [*enumerate(EDGE_CASE_TEXTS), *[(None, long_text)] * 2],
        ),
        "score",
        "hits",
    )
    *clean_rows, first, second = collect_sorted_by_id(
        score_toxicity(docs, TOY_MODEL, keep=["doc_id", "score"])
    )
    assert len(clean_rows) == len(EDGE_CASE_TEXTS) and all(
        row.hits == [] and 0 < row.score < 0.05 for row in clean_rows
    )
    assert first == second
    assert [
        (long_text[hit.start : hit.end], hit.term, hit.distance) for hit in first.hits
    ] == [("Idiott", "idiot", 1)]


def test_training_learns_toxic_terms_without_overfitting_to_duplicate_documents(spark):
    rng = Random(3)
    texts = [
        f"{prose(rng, 20)} {rng.choice(['dunderhead', 'nitwit'])} {prose(rng, 20)}"
        for _ in range(60)
    ]
    texts += [f"the harmless nitwit {prose(rng, 30)}"] * 60
    texts += [f"{prose(rng, 20)} outwit nitwig {prose(rng, 20)}" for _ in range(400)]
    labels = [(doc_id, int(doc_id < 120)) for doc_id in range(len(texts))] + [
        (0, 0),
        (1, None),
        (None, 1),
        (200, 7),
    ]
    model = train_toxicity_model(
        documents(spark, texts), make_df(spark, LABELS_SCHEMA, labels), expected_terms=2
    )
    assert set(model.finder.terms) == {"dunderhead", "nitwit"}
    scores = model.score(
        pa.array(
            [
                f"{prose(rng, 30)} {word}"
                for word in ("nitwit", "you dundrhead", "nitwig")
            ]
        )
    )
    assert (scores["score"] >= 0.7).tolist() == [True, True, False]
    with pytest.raises(ValueError, match="max_terms to be at least 2"):
        train_toxicity_model(
            documents(spark, texts),
            make_df(spark, LABELS_SCHEMA, labels),
            expected_terms=2,
            max_terms=1,
        )


def test_empty_training_set_uses_only_known_terms(spark):
    model = train_toxicity_model(
        documents(spark, []), make_df(spark, LABELS_SCHEMA, []), known_terms=["Nitwit"]
    )
    assert model.finder.terms == {"nitwit": 1.0}
    assert score_toxicity(documents(spark, []), model).count() == 0
    assert (
        ToxicityModel(TermFinder({})).score(pa.array(["you nitwit"]))["score"][0] < 0.05
    )


def test_classifies_held_out_documents_without_label_leakage(spark, data_dir, tmp_path):
    true_labels = {
        row.doc_id: row.toxic
        for row in queries.read_table(spark, data_dir, "labels").collect()
    }
    held_out_ids = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    flipped_labels = [
        (doc_id, 1 - toxic if doc_id in held_out_ids else toxic)
        for doc_id, toxic in true_labels.items()
    ]
    make_df(spark, LABELS_SCHEMA, flipped_labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    queries.read_table(spark, data_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = [
        row
        for row in queries.toxicity_scores(spark, str(tmp_path)).collect()
        if row.doc_id in held_out_ids
    ]
    assert all(row.held_out and row.predicted == (row.score >= 0.7) for row in rows)
    assert mean(row.predicted for row in rows if true_labels[row.doc_id]) >= 0.7
    assert mean(row.predicted for row in rows if not true_labels[row.doc_id]) <= 0.02


def test_flags_held_out_abuse_when_misspelled_or_padded_but_not_when_quoted(
    spark, data_dir
):
    docs, labels = (
        queries.read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out_filter = "crc32(string(doc_id)) % 3 = 1"
    model = train_toxicity_model(docs, labels.filter(f"NOT {held_out_filter}"))
    held_out_df = docs.join(labels, "doc_id").filter(held_out_filter)
    toxic_texts, clean_texts = (
        [row.text for row in held_out_df.filter(f"toxic = {label}").collect()]
        for label in (1, 0)
    )

    def count_flagged(texts: list[str]) -> int:
        return (model.score(pa.array(texts))["score"] >= 0.7).sum()

    def perturb_terms(transform) -> list[str]:
        """Return synthetic variants of the toxic texts with `transform` applied to each lexicon term."""
        terms = model.finder.terms
        return [
            re.sub(
                r"\w+",
                lambda m: transform(m[0]) if m[0].lower() in terms else m[0],
                text,
            )
            for text in toxic_texts
        ]

    padding = " ".join(" ".join(clean_texts).split()[:6000])
    doubled = perturb_terms(lambda word: word + word[-1])
    masked = perturb_terms(lambda word: f"{word[0]}*{word[2:]}")
    for perturbed in (doubled, masked, [f"{text} {padding}" for text in toxic_texts]):
        assert count_flagged(perturbed) >= 0.9 * count_flagged(toxic_texts) > 9
    assert count_flagged([*clean_texts, padding]) <= 0.01 * len(clean_texts)
    assert count_flagged(perturb_terms('the word "{}"'.format)) <= 0.3 * count_flagged(
        toxic_texts
    )
