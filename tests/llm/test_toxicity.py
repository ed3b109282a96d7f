"""Test deobfuscation against exhaustive lattice search, and toxicity scores on held-out documents.

The insults and their obfuscated variants are synthetic test data.
"""

import random
import tracemalloc
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    edge_case_rows,
    get_physical_plan,
    generate_text,
    read_sample_rows,
)
from tests.support import to_sorted_pandas, to_sorted_tuples
from tickerloom.llm import queries
from tickerloom.llm.kernels.characters import (
    NUM_CONTEXTS,
    RARE_WORD_COST,
    NUM_SYMBOLS,
    count_ngrams,
)
from tickerloom.llm.kernels.lattice import (
    LEET_SUBSTITUTIONS,
    Deobfuscator,
    build_lattice,
)
from tickerloom.llm.toxicity import (
    drop_toxic,
    fit_character_model,
    fit_toxicity,
    score_toxicity,
)
from tickerloom.runtime import create_local_df

INSULTS = ["idiot", "stupid", "loser"]
OBFUSCATED_TEXTS = {
    "1d10t": "idiot",
    "$tup1d!": "stupid!",
    "L0SER": "loser",
    "i d i o t": "idiot",
    "s.t.u.p.i.d": "stupid",
    "stu-pid": "stupid",
    "stuuuuupid": "stupid",
    "iddiot": "idiot",
    "l 0 s 3 r": "loser",
    "l0000serrrr": "loser",
    "i. d. i. o. t!": "idiot!",
    "stu pid": "stupid",
    "lloosseerr": "loser",
    "id\u200b\u0456\uff4ft": "idiot",
}


def labels(spark, rows):
    return create_local_df(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (
            i,
            " ".join(
                [
                    generate_text(i, 40),
                    *rng.choices(INSULTS, k=2 * (i % 4 == 0)),
                    generate_text(-i, 9),
                ]
            ),
        )
        for i in range(900)
    ]
    label_rows = [(i, int(i % 4 == 0)) for i in range(900)] + [
        (0, 1),
        (4, 0),
        (5, None),
        (None, 1),
        (5000, 1),
    ]
    return fit_toxicity(
        documents(spark, rows + edge_case_rows()), labels(spark, label_rows)
    )


def test_restores_obfuscated_words_and_preserves_plain_text(model):
    deobfuscator = Deobfuscator(model.characters)
    assert deobfuscator([f"Bake {word} rimo" for word in OBFUSCATED_TEXTS]) == [
        f"bake {word} rimo" for word in OBFUSCATED_TEXTS.values()
    ]
    plain_texts = [generate_text(7777, 500), "", "2024, 3 4 5 6 + $10"]
    assert (
        deobfuscator(plain_texts)
        == plain_texts
        == [deobfuscator([text])[0] for text in plain_texts]
    )


def test_deobfuscation_peak_memory_grows_sublinearly_with_batch_size(model):
    deobfuscator = Deobfuscator(model.characters)
    plain_text = generate_text(1, 300)

    def measure_peak_memory(batch_chars):
        texts = [f"{plain_text} 1d10t {plain_text}"] * (
            batch_chars // (2 * len(plain_text))
        )
        tracemalloc.start()
        try:
            assert deobfuscator(texts) == [f"{plain_text} idiot {plain_text}"] * len(
                texts
            )
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_memory(4 << 20) < 2 * measure_peak_memory(1 << 19)
    assert deobfuscator([]) == []


def test_model_fitted_on_sample_corpus_has_high_deobfuscation_accuracy(
    spark, market_dir
):
    rng = random.Random(1)
    deobfuscator = Deobfuscator(
        fit_character_model(documents(spark, read_sample_rows(market_dir)))
    )
    substitutes = {
        letter: [
            char for char, letters in LEET_SUBSTITUTIONS.items() if letter in letters
        ]
        for letter in "aeiost"
    }
    obfuscators = [
        lambda word, pos: "".join(
            rng.choice([letter, *substitutes.get(letter, "")]) for letter in word
        ),
        lambda word, pos: rng.choice([" ", ".", "-", ". "]).join(word),
        lambda word, pos: word[:pos] + word[pos] * rng.randint(1, 5) + word[pos:],
        lambda word, pos: word[:pos] + rng.choice(" *_") + word[pos:],
    ]
    words = [
        "idiot",
        "stupid",
        "loser",
        "moron",
        "worthless",
        "disgusting",
        "pathetic",
    ] * 20
    for obfuscate in obfuscators:
        restored = deobfuscator(
            [
                f"the {obfuscate(word, rng.randrange(1, len(word)))}, and"
                for word in words
            ]
        )
        assert (
            np.mean([text == f"the {word}, and" for text, word in zip(restored, words)])
            > 0.95
        )


def test_restores_split_words_and_mixed_obfuscations_like_full_decoding(
    spark, market_dir
):
    rng = random.Random(2)
    deobfuscator = Deobfuscator(
        fit_character_model(documents(spark, read_sample_rows(market_dir)))
    )
    examples = [
        "dis gus ting",
        "pa-the-tic",
        "st up id",
        "stu-p1d",
        "1d-10t",
        "stuu pid",
        "stu....p!d!",
    ]
    assert deobfuscator(examples) == [
        "disgusting",
        "pathetic",
        "stupid",
        "stupid",
        "idiot",
        "stupid",
        "stupid!",
    ]

    def obfuscate_letter(letter):
        substitutes = [
            char for char, letters in LEET_SUBSTITUTIONS.items() if letter in letters
        ]
        output_char = (
            rng.choice(substitutes) if substitutes and rng.random() < 0.2 else letter
        )
        return output_char * rng.choice([1] * 8 + [2, 4]) + rng.choice(
            [""] * 8 + [" ", " ", "-", ". "]
        )

    words = [
        "idiot",
        "stupid",
        "loser",
        "moron",
        "worthless",
        "disgusting",
        "pathetic",
    ] * 100
    texts = ["".join(map(obfuscate_letter, word)) for word in words]
    decodable = [
        (word, text)
        for word, text in zip(words, texts)
        if word in deobfuscator.decode(text)
    ]
    assert len(decodable) > 0.9 * len(words)
    assert [
        text for word, text in decodable if word not in deobfuscator([text])[0]
    ] == []


def test_decodes_out_of_vocabulary_word_with_known_term_prefix(spark):
    word_forms = " ".join(f"idiot{a}{b}" for a, b in product("aeu", "klmnp"))
    char_model = fit_character_model(documents(spark, [(1, word_forms)]))
    texts = ["id-io-tak", "iddiotak"]
    assert Deobfuscator(char_model, ["idiot"])(texts) == ["idiotak"] * len(texts)


@pytest.mark.parametrize("span", ["1d10t", "b a k 3", "l00$err", "x|.6"])
def test_decode_finds_minimum_cost_path(model, span):
    deobfuscator = Deobfuscator(model.characters)

    def compute_word_cost(word):
        context, ngram_cost = 0, RARE_WORD_COST
        for symbol in [*word, 0]:
            context = context % NUM_CONTEXTS * NUM_SYMBOLS + symbol
            ngram_cost += float(model.characters.grams[context])
        return min(ngram_cost, model.characters.word_costs.get(word, np.inf))

    def compute_path_cost(path):
        symbols = bytes(
            deobfuscator.table[ord(character)]
            for decoded, _ in path
            for character in decoded
        )
        return sum(channel_cost for _, channel_cost in path) + sum(
            map(compute_word_cost, filter(None, symbols.split(b"\0")))
        )

    assert deobfuscator.decode(span) == "".join(
        decoded
        for decoded, _ in min(product(*build_lattice(span)), key=compute_path_cost)
    )


def test_character_model_is_normalized_and_counts_are_additive_across_batches(model):
    np.testing.assert_allclose(
        np.exp(-model.characters.grams.reshape(-1, NUM_SYMBOLS)).sum(axis=1),
        1,
        rtol=1e-5,
    )
    words = pa.array([b"\1\2", b"\3", b"\1\2\3\4\5"])
    assert (
        count_ngrams(words) == count_ngrams(words[:1]) + count_ngrams(words[1:])
    ).all()
    assert count_ngrams(words).sum() == 8 + 3


def test_vocabulary_is_capped_and_other_words_fall_back_to_ngrams(spark):
    docs_df = documents(
        spark,
        [
            (
                1,
                "the the the the cat cat cat sat sat "
                + " ".join(f"{a}idiot" for a in "bcdfghjklm"),
            )
        ],
    )
    capped_model = fit_character_model(docs_df, frequent_words=2)
    assert len(capped_model.words) == 2 and Deobfuscator(capped_model)(
        ["th3 c4t bid1ot"]
    ) == ["the cat bidiot"]


def test_vocabulary_grows_with_corpus(spark):
    common_words = " ".join(map("".join, product("bcdfghjklmnpqrstvwx", repeat=4)))
    large_model = fit_character_model(
        documents(
            spark,
            enumerate([common_words, common_words, common_words, "zealot zealot"]),
        )
    )
    assert (
        Deobfuscator(large_model)(["zeallot", "zea lot", "z3-al-ot"]) == ["zealot"] * 3
    )
    assert len(large_model.words) == 19**4 + 1
    assert (
        list(map(large_model.word_costs.get, large_model.words.to_pylist()))
        == large_model.word_costs.costs.tolist()
    )
    assert all(
        large_model.word_costs.begins_word(word[:3])
        for word in large_model.words.to_pylist()
    )


def test_obfuscated_and_plain_insults_score_equally_even_at_end_of_long_text(
    spark, model
):
    texts = [
        f"{generate_text(1, 9)} {word}, {generate_text(2, 9)} {word}"
        for pair in OBFUSCATED_TEXTS.items()
        for word in pair
    ]
    texts += [f"{generate_text(3, 30_000)} 1d10t l0ser", "idiot loser"]
    scored_df = score_toxicity(documents(spark, enumerate(texts)), model)
    scores = to_sorted_pandas(scored_df, "doc_id")
    assert (
        scores.predicted.all()
        and scores.score[::2].tolist() == scores.score[1::2].tolist()
    )
    assert "Exchange" not in get_physical_plan(scored_df)


def test_flags_dense_passages_but_not_sparse_matches_in_long_text(spark):
    def make_text(seed, num_words, num_matches):
        words = generate_text(seed, num_words).split()
        for pos in random.Random(seed).sample(range(num_words), num_matches):
            words[pos] = "trash"
        return " ".join(words)

    rows = [
        (i, make_text(i, 200, 3 + i % 3 if i % 5 == 0 else int(i % 12 == 1)))
        for i in range(600)
    ]
    fitted_model = fit_toxicity(
        documents(spark, rows),
        labels(spark, [(i, int(i % 5 == 0)) for i in range(600)]),
    )
    clean_texts = [make_text(seed, 20_000, 8) for seed in range(1000, 1005)]
    toxic_texts = [
        make_text(2000, 200, 4),
        make_text(2001, 20_000, 400),
        f"{clean_texts[0]} {make_text(2002, 200, 5)} {clean_texts[1]}",
    ]
    scores = to_sorted_pandas(
        score_toxicity(
            documents(spark, enumerate(clean_texts + toxic_texts)), fitted_model
        ),
        "doc_id",
    )
    assert scores.predicted.tolist() == [0] * len(clean_texts) + [1] * len(toxic_texts)
    assert scores.score[len(clean_texts)] < scores.score[len(clean_texts) + 1]


def test_term_that_only_cooccurs_in_training_is_flagged_alone(spark):
    rows = [
        (
            i,
            f"{generate_text(i, 40)} {'idiot' * (i % 5 == 0)} {'clown' * (i % 15 == 0)}",
        )
        for i in range(300)
    ]
    fitted_model = fit_toxicity(
        documents(spark, rows),
        labels(spark, [(i, int(i % 5 == 0)) for i in range(300)]),
    )
    assert fitted_model.weights.keys() == {"idiot ", "clown "}
    scored_df = score_toxicity(
        documents(spark, enumerate(["what a cl0wn", "cloud"])), fitted_model
    )
    assert to_sorted_tuples(scored_df, "doc_id", "predicted") == [(0, 1), (1, 0)]


def test_drop_toxic_preserves_edge_case_rows_and_columns(spark, model):
    docs_df = documents(spark, [*edge_case_rows(), (99, "stupid loser")])
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
    assert sorted(to_sorted_tuples(filtered_df, "doc_id", "text"), key=repr) == sorted(
        edge_case_rows(), key=repr
    )


def test_model_fitted_on_empty_input_flags_nothing(spark):
    empty_df = documents(spark, [])
    empty_model = fit_toxicity(empty_df, labels(spark, []))
    assert to_sorted_tuples(
        score_toxicity(documents(spark, [(1, "idiot")]), empty_model)
    ) == [(1, 0.5, 0, [])]
    assert score_toxicity(empty_df, empty_model).collect() == []


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, market_dir, tmp_path
):
    true_labels = pq.read_table(f"{market_dir}/labels.parquet").to_pandas()
    scores = to_sorted_pandas(queries.toxicity_scores(spark, market_dir), "doc_id")
    assert len(scores) == len(read_sample_rows(market_dir))
    test_set = scores[scores.held_out].merge(true_labels)
    assert (
        test_set.predicted[test_set.toxic == 1].mean() > 0.6
        and test_set.predicted[test_set.toxic == 0].mean() < 0.03
    )

    (tmp_path / "documents.parquet").symlink_to(f"{market_dir}/documents.parquet")
    flipped_labels = true_labels.assign(
        toxic=true_labels.toxic ^ true_labels.doc_id.isin(test_set.doc_id).astype(int)
    )
    flipped_labels.to_parquet(tmp_path / "labels.parquet")
    assert to_sorted_pandas(
        queries.toxicity_scores(spark, str(tmp_path)), "doc_id"
    ).score.equals(scores.score)
