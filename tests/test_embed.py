import pytest

from vectorloom.operators.embed import embed_sentences, frequent_words


def vocab_and_stops(spark):
    vocab = spark.createDataFrame([("cat", [1.0, 0.0]), ("dog", [0.0, 1.0]), ("the", [9.0, 9.0]),
                                   ("貓", [2.0, 0.0])], "word string, vector array<double>")
    stops = spark.createDataFrame([("the",)], "word string")
    return vocab, stops


@pytest.mark.parametrize("bounded", [True, False])
def test_mean_of_known_non_stopword_tokens(spark, bounded):
    vocab, stops = vocab_and_stops(spark)
    texts = [(1, "the cat cat dog bird"), (2, "the"), (3, "Cat"), (4, ""), (5, "貓,dog"), (6, "  ")]
    df = spark.createDataFrame(texts, "k int, s string")
    kw = {"vocab_rows": 4, "stop_rows": 1} if bounded else {}
    got = {r.k: r for r in embed_sentences(df, ["k"], "s", vocab, stops, dim=2, with_counts=True, **kw).collect()}
    assert got[1].vector == pytest.approx([2 / 3, 1 / 3])
    assert (got[1].n_tokens, got[1].n_stop, got[1].n_known, got[1].n_unknown) == (5, 1, 3, 1)
    for k in (2, 3, 4, 6):
        assert got[k].vector == [0.0, 0.0]
    assert got[5].vector == pytest.approx([1.0, 0.5])
    assert got[4].n_tokens == 0 and got[2].n_stop == 1 and got[3].n_unknown == 1


def test_frequent_words_are_joined_apart(spark):
    # Made-up sentences in which one known and one unknown word are everywhere.
    rest = ["blue", "", "blue blue", "green x", "red"] * 20
    sentences = [(i, f"red unknown {w}" + " the" * (i % 3)) for i, w in enumerate(rest)] + [(900, "")]
    df = spark.createDataFrame(sentences, "n int, sentence string")
    vocab = spark.createDataFrame([("red", [1.0, 2.0]), ("blue", [3.0, 4.0]), ("green", [5.0, 0.0])], "word string, vector array<double>")
    stop = spark.createDataFrame([("the",)], "word string")
    found = lambda **kw: {tuple(map(str, r)) for r in embed_sentences(
        df, ["n"], "sentence", vocab, stop, dim=2, with_counts=True, **kw).collect()}
    assert found(frequent=70) == found(frequent=10_000) == found(vocab_rows=3, stop_rows=1)
    words = spark.createDataFrame([(w,) for _, text in sentences for w in text.split()] + [(None,)] * 500, "word string")
    assert {(r.word, r.vector and r.vector[0]) for r in frequent_words(words, vocab, 70).collect()} == {
        ("red", 1.0), ("unknown", None), ("the", None)}


def test_embedding_neither_explodes_nor_groups_sentences(spark):
    vocab, stops = vocab_and_stops(spark)
    df = spark.createDataFrame([(1, "cat dog " * 20_000), (2, None)], "k int, s string")
    found = embed_sentences(df, ["k"], "s", vocab, stops, dim=2, vocab_rows=4, stop_rows=1)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not any(step in plan for step in ("Aggregate", "Generate", "Exchange"))
    assert sorted(tuple(map(str, r)) for r in found.collect()) == [("1", "[0.5, 0.5]"), ("2", "[0.0, 0.0]")]


def test_vectors_are_added_in_the_order_of_words(spark):
    values = {f"w{i}": 1 / (i + 3) * 10 ** (i % 5) for i in range(40)}
    vocab = spark.createDataFrame([(w, [v]) for w, v in values.items()], "word string, vector array<double>")
    texts = [" ".join(list(values)[i::step]) for i in range(5) for step in (1, 2, 3)]
    df = spark.createDataFrame(list(enumerate(texts)), "k int, s string")
    got = embed_sentences(df, ["k"], "s", vocab, vocab.select("word").limit(0), dim=1, vocab_rows=40, stop_rows=0).collect()
    for row in got:
        total = 0.0
        for word in texts[row.k].split():
            total += values[word]
        assert row.vector == [total / len(texts[row.k].split())]


@pytest.mark.parametrize("bounded", [True, False])
def test_word_lists_stay_beside_their_vectors(spark, bounded):
    vocab, stops = vocab_and_stops(spark)
    df = spark.createDataFrame([("a", ["cat", "the", "dog"]), ("b", [])], "k string, words array<string>")
    kw = {"vocab_rows": 4, "stop_rows": 1} if bounded else {}
    got = embed_sentences(df, ["k", "words"], "words", vocab, stops, dim=2, **kw).collect()
    assert {r.k: (r.words, r.vector) for r in got} == {"a": (["cat", "the", "dog"], [0.5, 0.5]), "b": ([], [0.0, 0.0])}
