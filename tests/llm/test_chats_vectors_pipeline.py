"""Chat formatting, embedding groups, link components and the whole pipeline."""

import json

import numpy as np
from hypothesis import given, settings, strategies as st

import corpus_pipeline
from loadbay.llm import chat, near_vectors
from loadbay.llm.components import components

TEXT = st.text(alphabet="<|\\>end\n user", max_size=20)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "system", "a|b>", "end", ""]), TEXT), max_size=5))
def test_formatted_chats_read_back(turns):
    text, loss = chat.write(turns)
    assert chat.read(text) == turns
    assert [chat.unescape(text[a:b]) for a, b in loss] == [said for role, said in turns if role == "assistant"]


def test_layouts_give_the_same_turns(spark):
    # made-up records, one per layout
    same = [{"prompt": "q", "response": "a"}, {"instruction": "q", "output": "a"},
            {"messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a"}]},
            {"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]}]
    odd = [json.dumps({"other": [1]}), "{broken", "[]", None]
    rows = [(i, json.dumps(r)) for i, r in enumerate(same)] + [(9 + i, r) for i, r in enumerate(odd)]
    got = {r["conv_id"]: r for r in chat.format_chats(spark.createDataFrame(rows, "conv_id long, record string")).collect()}
    assert {got[i]["formatted"] for i in range(4)} == {"<|user|>\nq<|end|>\n<|assistant|>\na<|end|>\n"}
    assert all(got[9 + i]["formatted"] is None and got[9 + i]["fingerprint"] for i in range(4))


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(6, 40)] + [(200, 200), (301, 300), (300, 301)]
    got = {r["id"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == ({i: 100 for i in range(100, 161)} | {i: 5 for i in range(5, 40)} | {300: 300, 301: 300})


def test_vector_links_match_brute_force(spark):
    draw = np.random.default_rng(4)
    base = draw.normal(size=(60, 8))
    rows = [*base, *(base[:30] + draw.normal(size=(30, 8)) * 0.12), *np.repeat(base[:1], 50, axis=0), *(base[:5] * 1e-30)]
    vectors = [[float(np.float32(x)) for x in row] for row in rows]
    odd = [None, [], [0.0] * 8, [float("nan")] + [1.0] * 7, [None] + [1.0] * 7, [float("inf")] * 8, [1.0, 2.0]]
    table = spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors + odd)], "vec_id long, embedding array<float>, cell int")
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = unit @ unit.T >= 0.95
    np.fill_diagonal(links, False)
    group = np.arange(len(vectors))
    for _ in vectors:
        for i, j in zip(*np.nonzero(links)):
            group[i] = group[j] = min(group[i], group[j])
    for size in (4096, 20):  # one cell, and several with blocks
        got = {r["vec_id"]: r for r in near_vectors.near_duplicate_vectors(table, cell_vectors=size).collect()}
        assert [got[i]["n_links"] for i in range(len(vectors))] == links.sum(axis=1).tolist()
        assert [got[i]["component_id"] for i in range(len(vectors))] == group.tolist()
        assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(len(vectors), len(vectors + odd)))
    assert near_vectors.near_duplicate_vectors(table.limit(0)).count() == 0


def test_vectors_of_every_length_are_compared(spark):
    vectors = [[1.0, 2.0, 3.0], [1.0, 2.0], [2.0, 4.0, 6.0], [2.0, 4.0], [1.0, 2.1], [5.0]]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_vectors.near_duplicate_vectors(table).collect()}
    assert got == {0: (1, 0), 2: (1, 0), 1: (2, 1), 3: (2, 1), 4: (2, 1), 5: (0, 5)}


def test_pipeline_stages_keep_clean_documents(spark, tmp_path):
    draw = np.random.default_rng(8)
    texts = [" ".join("".join(draw.choice(["ka", "ro", "mi", "tu", "le"], 3)) for _ in range(60)) for _ in range(40)]
    item = " ".join(texts[3].split()[10:40])
    texts += [texts[0], texts[0] + " more", None, "", "123 456", "write to a@b.de " + texts[1][:200]]
    rows = [(i, text, ["xx", None][i % 2], ["s", None][i % 2], None, "extra") for i, text in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, probability string"
    folder = str(tmp_path)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.createDataFrame(rows, schema)
    gone = [{42, 43, 44}, {40, 41}, {3}, set()]
    for (_, stage), expected in zip(corpus_pipeline.STAGES[:-1], gone):
        after = stage(spark, docs, folder)
        assert after.columns == docs.columns
        before = {r["doc_id"] for r in docs.collect()}
        assert before - {r["doc_id"] for r in after.collect()} == expected
        docs = spark.createDataFrame(after.collect(), after.schema)
    assert "[EMAIL]" in docs.where("doc_id = 45").first()["text"]
    assert corpus_pipeline.STAGES[-1][1](spark, docs, folder).count() > 0
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0
