"""Operators on documents, against plain computations on small made-up rows."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies as st

from loadbay.llm import (
    decontaminate, language, language_model, mixing, near_duplicates, pii, quality, repeated_spans, words,
)

# Columns that operators use inside themselves must not clash with a caller's.
DOCS = "doc_id long, text string, lang string, source string, n_chars long, score double, content string, id long, hash long, n long, key long"


def documents(spark, texts, langs=None, sources=None):
    rows = [(i, text, langs[i] if langs else "en", sources[i] if sources else "s", len(text or ""), 0.5, "x", 1, 1, 1, 1)
            for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def rows_by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


def prose(seed, size, vocabulary=3000):
    draw = np.random.default_rng(seed)
    return " ".join(f"w{n}" + ("." if i % 9 == 8 else "") for i, n in enumerate(draw.integers(0, vocabulary, size)))


ODD = [None, "", "  \n ", "one", "é ß 你好 \U0001f600", "word " * 30_000]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=" \n\tabcAé\x1f", max_size=12)), min_size=1, max_size=6))
def test_words_are_the_runs_between_white_space(texts):
    for at, part in words.slices(pa.array(texts, pa.string()), 10):
        found = words.words(part)
        got = [(at + d, bytes(found.data[a:b]).decode()) for d, a, b in zip(found.doc, found.start, found.end)]
        assert got == [(at + i, w) for i, text in enumerate(part.to_pylist())
                       for w in re.findall(r"[^ \t\n\v\f\r]+", text)]
        same = {}
        for (_, word), value in zip(got, found.hash):
            assert same.setdefault(word, value) == value
        assert len(set(same.values())) == len(same)


def test_near_duplicates_match_brute_force(spark):
    base = prose(1, 300).split()
    texts = [" ".join(base), " ".join(base), " ".join(base).upper()]
    for k in range(12):  # near copies with one to twelve changed words
        changed = list(base)
        changed[::300 // (k + 1)] = [f"x{k}"] * len(changed[::300 // (k + 1)])
        texts.append(" ".join(changed))
    form = prose(20, 300).split()  # a form filled in ten ways, 0.7 alike, each with a near copy
    for copy in range(2):
        for k in range(10):
            filled = list(form)
            filled[5 + 2 * k::60] = [f"y{k}"] * len(filled[5 + 2 * k::60])
            texts.append(" ".join(filled[copy:]))
    texts += [prose(seed, 200) for seed in range(2, 12)] + ["a b c", "a b c", "a b d"] + ODD
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and len(a & b) >= 0.8 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    got = rows_by_id(near_duplicates.duplicate_classes(documents(spark, texts)))
    assert [got[i]["class_id"] for i in range(len(texts))] == group
    assert all(row["kept"] == (row["class_id"] == i) for i, row in got.items())


def test_register_agreement_estimates_weighted_similarity():
    a, b = np.arange(60, dtype=np.uint64), np.arange(20, 80, dtype=np.uint64)
    gram = words.mix(np.r_[a, np.repeat(b, 2)] + np.uint64(9))  # all of b twice: only proportions count
    doc = np.r_[np.zeros(60, int), np.ones(120, int)]
    left, right = near_duplicates.signatures(doc, gram, 2, registers=4000)
    assert abs((left == right).mean() - 40 / 80) < 0.04


def test_repeated_runs_of_sentences_go(spark):
    passage = "One passage that many share has quite some words in it. It goes on for another sentence with ten more words, and ends."
    own = ["Own words stay here.", "Nothing else has these own words at all, they stay."]
    got = rows_by_id(repeated_spans.without_repeats(documents(
        spark, [f"{own[0]} {passage}", f"{own[1]}\n{passage} The end.", passage, "Short. Short.", *ODD])))
    assert got[1]["text"] == f"{own[1]}\nThe end." and got[1]["removed_sentences"] == 2
    assert got[2]["text"] == "" and set(got) == {1, 2}


def test_repeats_inside_long_sentences_go(spark):
    shared = [prose(seed, 51).replace(".", "") for seed in range(30, 50)]
    texts = [f"{prose(60 + i, 7 + i % 5).replace('.', '')} {shared[i % 20]} {prose(160 + i, 9).replace('.', '')}" for i in range(40)]
    loops = ["la li lu " * 40, "Now li lu " + "la li lu " * 40, "word " * 500, "word " * 300]
    got = rows_by_id(repeated_spans.without_repeats(documents(spark, texts + loops)))
    assert set(got) == {*range(20, 40), 41, 43}
    for i in range(20, 40):  # what stays is the text's own, and the passage's edges
        assert got[i]["removed_sentences"] == 1 and 20 <= len(texts[i].split()) - len(got[i]["text"].split()) <= 51
    assert len(got[41]["text"].split()) < 20 and got[43]["text"] == ""


def test_short_last_sentences_of_a_repeat_go(spark):
    passage = "This first sentence of the shared passage has just enough words to be a start. Then six words follow it here. And five at last."
    got = rows_by_id(repeated_spans.without_repeats(documents(
        spark, [f"{passage} One text goes on like this.", f"{passage} Another one ends in its own way."])))
    assert got[1]["text"] == "Another one ends in its own way." and got[1]["removed_sentences"] == 3 and set(got) == {1}


def test_copies_end_up_empty(spark):
    text = prose(9, 123) + ". Short end."
    assert {i: row["text"] for i, row in rows_by_id(
        repeated_spans.without_repeats(documents(spark, [text, text, text.upper()]))).items()} == {1: "", 2: ""}


def test_repeats_keep_the_bytes_around_them(spark):
    text = "İİ ẞ first. " + "a b c d e f g h i j k. l m n o p q r s t u v w. " + "İ last 你."
    got = rows_by_id(repeated_spans.without_repeats(documents(spark, [text, "你 own. " + text[text.index("a b"):]])))
    assert set(got) == {1} and got[1]["text"] == "你 own. "


def test_edited_benchmark_passages_are_found(spark):
    item = prose(3, 40)
    edited = item.split()
    edited[7], edited[20], edited[30:31] = "changed", "too", []
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, prose(4, 30)), (5, item)], "item_id long, text string")
    docs = documents(spark, [f"{prose(5, 90)} {' '.join(edited).upper()} {prose(6, 90)}", prose(7, 400), *ODD])
    for size in (10**7, 200):  # all items at once, and in parts
        found = decontaminate.contaminated(docs, benchmark, part_characters=size).collect()
        assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(0, 1), (0, 5)]
        assert all(0.8 < r["score"] < 1 for r in found)
    assert decontaminate.contaminated(docs, benchmark.limit(0)).count() == 0


def test_long_copies_from_long_benchmark_items_are_found(spark):
    item = prose(8, 200).split()
    texts = [f"{prose(9, 60)} {' '.join(item[at:at + size])} {prose(10, 60)}" for at, size in ((0, 90), (70, 90), (110, 90), (70, 40))]
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = rows_by_id(decontaminate.contaminated(documents(spark, texts), benchmark))
    assert set(found) == {0, 1, 2} and all(0.4 < row["score"] < 0.5 for row in found.values())


def test_alignment_equals_the_full_table():
    draw = np.random.default_rng(2)
    for _ in range(30):
        a, b = draw.integers(0, 4, 12), draw.integers(0, 4, 20)
        table = np.zeros((13, 21))
        for i in range(12):
            for j in range(20):
                table[i + 1, j + 1] = max(0, table[i, j] + (1 if a[i] == b[j] else -1), table[i, j + 1] - 1, table[i + 1, j] - 1)
        assert decontaminate.align(a, b) == table.max() / 12


# Made-up addresses and numbers; the card and account numbers are test values with valid check digits.
PERSONAL = [
    ("mail a.b@c.de and x@y@z.com, @no.pe", ["email:5:13", "email:20:27"]),
    ("host 10.0.0.1 not 10.0.0.999 nor 1.2.3", ["ip:5:13"]),
    ("card 4111 1111 1111 1111, 4111 1111 1111 1112", ["card:5:24"]),
    ("call +1 (555) 555-0100 or +12", ["phone:5:22"]),
    ("é IBAN DE89 3704 0044 0532 0130 00.", ["iban:7:34"]),
    ("a@b.c_x@d.e", ["email:0:5", "email:5:11"]),
    ("phone 030 1234 5678; quite another thing is the order 030 1234 5678", ["local_phone:6:19"]),
    ("the microphone 030 1234 5678 and a recall 040-123-4567", []),
    (None, []), ("", []), ("1" * 50_000 + "@" * 50_000 + "a" * 50_000, []),
]


def test_personal_data_spans(spark):
    got = rows_by_id(pii.find(documents(spark, [text for text, _ in PERSONAL])))
    for i, (_, expected) in enumerate(PERSONAL):
        assert [f"{s['kind']}:{s['start']}:{s['end']}" for s in got[i]["spans"]] == expected


def test_context_is_whole_words():
    scores = [pii.spans(f"{before} 10.0.0.1")[0].score for before in ("trip to", "the ip", "IP:", "ghosts at", "host" + " " * 50)]
    assert scores == [0.6, 0.8, 0.8, 0.6, 0.6]


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="a1.@-_ +", max_size=25))
def test_emails_equal_the_plain_pattern(text):
    plain = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    assert list(pii.emails(text)) == [m.span() for m in plain.finditer(text)]


def test_masking_keeps_all_other_columns(spark):
    docs = documents(spark, ["write to a@b.de now", "nothing", None])
    masked = pii.mask(docs)
    assert masked.columns == docs.columns
    assert [r["text"] for r in masked.orderBy("doc_id").collect()] == ["write to [EMAIL] now", "nothing", None]


SYLLABLES = {"xx": "ka ro mi tu", "yy": "sch ung ein ber", "zz": "eau oux tre ion"}


def sample_of(lang, seed, size=40):
    draw = np.random.default_rng(seed)
    return " ".join("".join(draw.choice(SYLLABLES[lang].split(), 3)) for _ in range(size))


def test_language_of_unseen_texts(spark):
    langs = [list(SYLLABLES)[i % 3] for i in range(150)]
    docs = documents(spark, [sample_of(lang, i) for i, lang in enumerate(langs)], langs)
    model = language.train(docs.where("doc_id < 100"))
    got = rows_by_id(language.identify(docs, model))
    assert all(got[i]["lang_pred"] == langs[i] and 0.5 < got[i]["score"] <= 1 for i in range(100, 150))
    odd = rows_by_id(language.identify(documents(spark, [*ODD, "12 !!"]), model))
    assert [i for i, row in odd.items() if row["lang_pred"] == "und"] == [0, 1, 2, 6]
    for some in (docs.limit(0), docs.where("lang = 'xx'")):  # nothing, or one language, to learn from
        assert language.identify(docs, language.train(some)).count() == 150


def test_codewords_differ_in_many_bits():
    for n in (2, 4, 7, 40):
        code = language.codewords(n)
        apart = [(a != b).sum() for i, a in enumerate(code) for b in code[:i]]
        assert min(apart) >= (1 if n == 2 else 3)


def test_quality_of_unseen_texts(spark):
    texts = [prose(i, 60) if i % 4 else prose(i, 60).replace(" ", "!! ").upper() for i in range(200)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(120)] + [(500, 1), (3, None)], "doc_id long, quality int")
    got = rows_by_id(quality.score(docs, quality.train(docs, labels)))
    assert all((got[i]["score"] > 0.5) == (i % 4 > 0) for i in range(120, 200))
    assert all(row["score"] == 0.5 for row in quality.score(docs, quality.train(docs, labels.limit(0))).collect())


def plain_katz(texts):
    """Base score and score of a text, by a word-by-word computation over ``texts``."""
    split = [[*re.findall(r"[^ \t\n\v\f\r]+", (text or "").lower()), None] for text in texts]
    single = Counter(word for text in split for word in text)
    pairs = Counter(pair for text in split for pair in zip([None, *text], text))
    total = sum(single.values())

    def discounted(counts):
        factor = language_model.discounts(Counter(counts.values()))
        return {key: n * (factor[n] if n < len(factor) else 1) for key, n in counts.items()}

    p = {word: n / total for word, n in discounted(single).items()}
    unknown = 1 - sum(p.values())
    after, left = {}, {}
    for (context, word), n in discounted(pairs).items():
        after.setdefault(context, {})[word] = n / single[context]
    for context, seen in after.items():
        most = 1 - 0.5 / (single[context] + 0.5)
        held = sum(seen.values())
        after[context] = {word: q * min(1, most / held) for word, q in seen.items()}
        left[context] = (1 - sum(after[context].values())) / (1 - sum(p[word] for word in seen))
        everything = sum(after[context].values()) + left[context] * (unknown + sum(q for word, q in p.items() if word not in seen))
        assert everything == pytest.approx(1)

    def score(text):
        base = logs = 0
        text = [*re.findall(r"[^ \t\n\v\f\r]+", (text or "").lower()), None]
        for context, word in zip([None, *text], text):
            base += np.log10((single[word] + 0.5) / (total + 0.5 * (len(single) + 1)))
            logs += np.log10(after.get(context, {}).get(word) or left.get(context, 1) * p.get(word, unknown))
        return base, logs, sum(word in single for word in text), len(text)
    return score


@pytest.mark.parametrize("frequent", [0.0, 0.002, 2.0])  # held in tasks: all, some, nothing
def test_language_model_equals_plain_katz(spark, frequent):
    texts = [prose(i, 200, 90) for i in range(12)] + ODD[:5] + ["one word " * 40]
    new = [prose(50, 80, 130), "never seen", *texts]
    expected = plain_katz(texts)
    model = language_model.train(documents(spark, texts), frequent, bucket_tokens=500)
    got = rows_by_id(language_model.score(documents(spark, new), model))
    for i, text in enumerate(new):
        row = got[i]
        assert (row["base_score"], row["score"], row["n_known"], row["n_tokens"]) == pytest.approx(expected(text), abs=1e-6)


def test_language_model_of_nothing(spark):
    docs = documents(spark, ["never seen", None])
    new = rows_by_id(language_model.score(docs, language_model.train(docs.limit(0))))
    assert new[0]["n_tokens"] == 3 and new[0]["n_known"] == 0 and new[0]["score"] <= 0
    assert language_model.score(docs.limit(0), language_model.train(docs)).count() == 0


def test_mix_meets_the_targets(spark):
    draw = np.random.default_rng(3)
    n = 6000
    docs = documents(spark, ["w " * int(k) for k in draw.integers(5, 20, n)],
                     [None if i % 50 == 0 else "en" if i % 3 else "fr" for i in range(n)],
                     ["hot" if i % 2 else f"s{i % 5}" for i in range(n)])
    docs = docs.withColumns({"topic": mixing.text_form(), "tokens": mixing.tokens()})
    targets = {"lang": spark.createDataFrame([("en", 1.0), ("fr", 1.0), ("xx", 5.0)], "lang string, share double"),
               "source": mixing.tempered(docs, "source"), "topic": mixing.tempered(docs, "topic")}
    got = mixing.sample_to_targets(docs, targets).select("lang", "tokens").toPandas().groupby("lang").tokens.sum()
    assert set(got.index) == {"en", "fr"} and abs(got["en"] / got.sum() - 0.5) < 0.03
    assert mixing.sample_to_targets(docs.limit(0)).count() == 0
    assert "Python" not in mixing.sample_to_targets(docs)._jdf.queryExecution().toString()


def test_small_sources_do_not_shrink_the_mix(spark):
    n, small = 6000, 200  # each of the first texts has a source of its own
    docs = documents(spark, ["w " * (5 + i % 15) for i in range(n)], ["en" if i % 3 else "fr" for i in range(n)],
                     [f"own{i}" if i < small else "big" if i % 4 else "other" for i in range(n)])
    docs = docs.withColumns({"topic": mixing.text_form(), "tokens": mixing.tokens()})
    got = mixing.sample_to_targets(docs).select("doc_id", "source", "tokens", "probability").toPandas()
    assert abs(got.tokens.sum() / docs.agg({"tokens": "sum"}).first()[0] - 0.5) < 0.03
    assert (got.doc_id < small).sum() == small and got.probability.max() <= 1
    rest = got[got.doc_id >= small].groupby("source").tokens.sum()
    total = docs.where(f"doc_id >= {small}").groupBy("source").sum("tokens").toPandas().set_index("source")["sum(tokens)"]
    assert rest["big"] / rest["other"] == pytest.approx((total["big"] / total["other"]) ** 0.7, rel=0.1)
