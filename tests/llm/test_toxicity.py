"""Tests for deobfuscation and toxicity scoring. All insults and obfuscations are synthetic."""

from __future__ import annotations

import itertools
import random
import re
import zlib

import numpy as np
import pytest

from martflow.llm import deobfuscation, jobs, toxicity
from martflow.llm.texts import Texts
from martflow.llm.training import held_out, training_labels
from tests.helpers import assert_rows, read_table
from tests.llm.corpus import (
    create_documents_df,
    create_df,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)

INSULTS = ("idiot", "stupid", "loser", "worthless")
OBFUSCATED_INSULTS = {
    "1d10t": "idiot",
    "$tup!d": "stupid",
    "l053r": "loser",
    "i d i o t": "idiot",
    "s.t.u.p.i.d": "stupid",
    "l 0 5 3 r": "loser",
    "stuuuuupid": "stupid",
    "iddiot": "idiot",
    "W0RTHL3SSSSS": "worthless",
    "st*pid": "stupid",
    "los-er": "loser",
    "i  d  i  o  t": "idiot",
    "l - o - s - e - r": "loser",
    "stu\u200bpid": "stupid",
    "i d i o o o t": "idiot",
    "lo0o0ser": "loser",
}


def _make_text_with_words(seed: int, n_words: int, extra_words) -> str:
    words = prose(seed, n_words).split(" ")
    rng = random.Random(seed)
    for word in extra_words:
        words.insert(rng.randrange(len(words)), word)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (i, _make_text_with_words(i, 80, rng.choices(INSULTS, k=3 * (i % 4 == 0))))
        for i in range(600)
    ]
    labels = [(i, int(i % 4 == 0)) for i in range(600)] + [
        (None, 1),
        (1, None),
        (4, 1),
        (2, 7),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows + make_edge_case_rows(1000))
    )
    return toxicity.ToxicityModel.fit(
        docs, create_df(spark, labels, "doc_id long, label int")
    )


def test_restores_obfuscated_words_and_only_lowercases_plain_text(spark, model):
    cases = {
        f"ra {obfuscated} ra": f"ra {word} ra"
        for obfuscated, word in OBFUSCATED_INSULTS.items()
    }
    cases |= {
        text: text.lower()
        for text in (prose(7001, 500), "In 2024, 15 + 7 = 22", "Loser!")
    }
    docs = create_documents_df(spark, enumerate([*cases, None]))
    restored_df = deobfuscation.with_restored_text(docs, model.costs).select(
        "text", "restored"
    )
    assert_rows(restored_df, [*cases.items(), (None, "")])


def test_preserves_numbers_and_word_boundaries(spark, model):
    cases = {"s t u p i d  l o s e r": "stupid  loser", "ra 1d10t!": "ra idiot!"}
    cases |= {
        text: text for text in ("1.2.3.4", "1 - 3 - 5 - 7", "0 0 0 0", "* * *", "a", "")
    }
    restored_df = deobfuscation.with_restored_text(
        create_documents_df(spark, enumerate(cases)), model.costs
    )
    assert_rows(restored_df.select("text", "restored"), cases.items())


def test_batch_restoration_matches_per_text_restoration(model):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices("idos  .10$!*", k=rng.randrange(12))).encode()
        for _ in range(500)
    ]
    per_text_units = [
        deobfuscation.restore_texts([text], model.costs, {}).units for text in texts
    ]
    batch_units = deobfuscation.restore_texts(texts, model.costs, {}).units
    assert batch_units.tolist() == np.concatenate(per_text_units).tolist()


def test_restores_most_obfuscated_words_from_held_out_sample(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    costs = deobfuscation.fit_character_costs(docs.filter(~held_out()))
    held_out_text = " ".join(
        row.text or "" for row in docs.filter(held_out()).sort("doc_id").collect()
    )
    words = random.Random(3).sample(re.findall(r"\b[a-z]{4,10}\b", held_out_text), 300)
    leet_table = str.maketrans("aeiost", "4310$7")
    for obfuscate in [
        " ".join,
        ".".join,
        " - ".join,
        lambda word: word[:2] + word[2] * 5 + word[3:],
        lambda word: word[0] + word[1:4].translate(leet_table) + word[4:],
    ]:
        restored = deobfuscation.restore_texts(
            [obfuscate(word).encode() for word in words], costs, {}
        )
        lines = "".join(map(chr, restored.units)).splitlines()
        assert np.mean(np.array(lines) == words) > 0.85, obfuscate("example")


def test_viterbi_finds_minimum_cost_path(model):
    def path_cost(path) -> int:
        total = context = 0
        for code, channel_cost in path:
            total += channel_cost
            if code != deobfuscation._DROPPED:
                symbol = int(deobfuscation._SYMBOLS[code])
                total += model.costs[context * 32 + symbol]
                context = (context * 32 + symbol) % 32**3 if symbol else 0
        return total

    for obfuscated in OBFUSCATED_INSULTS:
        units = Texts.of_characters([obfuscated.encode()], lower=True).units
        lattice = deobfuscation._build_lattice(units, model.costs)
        candidates = [
            dict(deobfuscation._iter_candidates(cell)) for cell in lattice.tolist()
        ]
        best_codes = np.frombuffer(
            deobfuscation._viterbi(lattice.tobytes(), model.costs), np.uint32
        )
        best_path = [
            (code, channel_costs[code])
            for code, channel_costs in zip(best_codes.tolist(), candidates)
        ]
        assert path_cost(best_path) == min(
            map(path_cost, itertools.product(*(c.items() for c in candidates)))
        )


def test_segmented_decoding_matches_full_lattice_decoding(model):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("idotsalé  .10$!*-\n", k=60)).encode() for _ in range(300)
    ]
    lattice = deobfuscation._build_lattice(
        Texts.of_characters(texts).units, model.costs
    )
    expected_codes = np.frombuffer(
        deobfuscation._viterbi(lattice.tobytes(), model.costs), np.uint32
    )
    restored = deobfuscation.restore_texts(texts, model.costs, {})
    assert (
        restored.units.tolist()
        == expected_codes[expected_codes != deobfuscation._DROPPED].tolist()
    )


def test_detects_obfuscated_insults_at_any_position(spark, model):
    toxic_texts = [
        _make_text_with_words(2000 + n, 90, [word] * 2)
        for n, word in enumerate(OBFUSCATED_INSULTS)
    ]
    toxic_texts.append(prose(2100, 50_000) + " 1d10t l053r stupid")
    clean_texts = [prose(3000 + n, 40 * n) for n in range(30)]
    scored_df = toxicity.with_toxicity(
        create_documents_df(spark, enumerate(toxic_texts + clean_texts)), model
    )
    assert_rows(
        scored_df.select("doc_id", "predicted"),
        enumerate([1] * len(toxic_texts) + [0] * 30),
    )


def test_edge_case_rows_are_scored_and_kept_unchanged(spark, model):
    clean_docs = with_conflicting_columns(
        create_documents_df(spark, make_edge_case_rows(0))
    )
    docs = clean_docs.union(
        with_conflicting_columns(create_documents_df(spark, [(99, "stupid idiot")]))
    )
    assert_rows(toxicity.drop_toxic(docs, model), clean_docs)
    scores = (
        toxicity.with_toxicity(clean_docs, model)
        .select("text", "score")
        .distinct()
        .collect()
    )
    assert len(scores) == len(dict(scores)) and all(
        0 <= score < 0.5 for _, score in scores
    )


def test_model_fit_on_empty_data_predicts_non_toxic(spark):
    empty_docs = create_documents_df(spark, [])
    empty_model = toxicity.ToxicityModel.fit(
        empty_docs, create_df(spark, [], "doc_id long, label int")
    )
    assert toxicity.with_toxicity(empty_docs, empty_model).isEmpty()
    scored_df = toxicity.with_toxicity(
        create_documents_df(spark, [(1, "1d10t"), (2, None)]), empty_model
    )
    assert_rows(scored_df.select("score", "predicted"), [(0.5, 0)] * 2)


def test_toxic_near_duplicates_do_not_mark_benign_words_as_toxic(spark):
    rows = [
        (i, _make_text_with_words(i, 80, INSULTS[: 2 * (i % 4 == 0)]))
        for i in range(200)
    ]
    toxic_text = _make_text_with_words(
        500, 400, [*INSULTS, "xylophone", "quixotic", "zymurgy"]
    )
    rows += [(4 * i, f"{toxic_text} {prose(i, 2)}") for i in range(100, 140)]
    labels = create_df(
        spark, [(i, int(i % 4 == 0)) for i, _ in rows], "doc_id long, label int"
    )
    word_probs = toxicity.ToxicityModel.fit(
        create_documents_df(spark, rows), labels
    ).lexicon.words
    assert {word for word, prob in word_probs.items() if prob > 0.5} == set(INSULTS[:2])


def test_training_labels_exclude_held_out_rows(spark):
    labels = create_df(spark, [(i, 1) for i in range(-5, 60)], "doc_id long, toxic int")
    expected = [(i, 1) for i in range(-5, 60) if zlib.crc32(str(i).encode()) % 3 != 1]
    assert_rows(training_labels(labels, "toxic"), expected)


def test_held_out_accuracy_on_the_sample(spark, sample_dir):
    labels = {row.doc_id: row.toxic for row in read_table(sample_dir, "labels")}
    rows = jobs.toxicity_scores(spark, sample_dir).collect()
    correct = [
        r.predicted == labels[r.doc_id]
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    assert len(rows) == len(read_table(sample_dir, "documents"))
    assert sum(correct) / len(correct) > 0.95
