"""The corpus operators on small made-up tables, against brute force, round trips or held-out rows."""

import os
import random
import tracemalloc

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillbook.llm import chat_format, language_id, posting_lists, quality
from tillbook.llm.chunk_encoding import ChunkEncoder, decode_ids, encode_text, load_encoding
from tillbook.llm.components import connected
from tillbook.llm.decontamination import benchmark_overlaps
from tillbook.llm.near_duplicates import near_duplicate_classes
from tillbook.llm.personal_data import find_personal_data, mask_personal_data
from tillbook.llm.posting_lists import nearest_neighbours
from tillbook.llm.repeated_passages import repeated_passages
from tillbook.llm.sharding import ShardTree, assign_shards

ODD_TEXTS = [None, "", "  \t\n", "word", "é" * 5000, "<|endoftext|> x<|endoftext|>", "a  b　c  d 's 'll\r\n\r\n 12", "\U0001f600  \x00 x"]


def words(count, seed):
    pick = random.Random(seed)
    return ["".join(pick.choice("abcdefghijklmnop") for _ in range(pick.randint(2, 8))) for _ in range(count)]


def documents(spark, texts, first=0):
    """A clashing column and an odd name ride along."""
    return spark.createDataFrame([(first + k, t, 1.0, "n") for k, t in enumerate(texts)], "doc_id long, text string, score double, id string")


def test_encoding_equals_the_tokenizers_library(spark):
    shared = " ".join(words(3000, 1))
    texts = [*ODD_TEXTS, shared, "x" + shared + " end", " ".join(words(2000, 2)) + shared, "no space" * 2000, "  " * 4000 + "a"]
    ids = encode_text(F.col("text"))
    rows = documents(spark, texts).select("doc_id", ids.alias("ids")).select("doc_id", "ids", decode_ids(F.col("ids")).alias("back")).collect()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for row in rows:
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert row.back == text


def test_shared_chunks_are_encoded_once():
    encoder = ChunkEncoder(load_encoding())
    shared = " ".join(words(5000, 3))
    encoder.encode("one start " + shared)
    before = len(encoder.chunks)
    encoder.encode("another beginning of it " + shared)
    assert before > 5 and len(encoder.chunks) <= before + 2


def test_near_duplicates_equal_brute_force(spark):
    pick = random.Random(5)
    texts = list(ODD_TEXTS)
    for seed in range(12):
        base = words(60, seed)
        for _ in range(8):
            copy = list(base)
            for _ in range(pick.choice([0, 1, 3, 5, 9])):
                copy[pick.randrange(len(copy))] = "changed" + str(pick.random())
            texts.append(" ".join(copy).upper() if pick.random() < 0.2 else "\n".join(copy))
    sets = []
    for text in texts:
        w = (text or "").encode().lower().split()
        sets.append(set(zip(w, w[1:])) if len(w) > 1 else set(map(lambda x: (x,), w)))
    label = list(range(len(texts)))
    for _ in texts:
        for a, one in enumerate(sets):
            for b in range(a):
                if one and sets[b] and 100 * len(one & sets[b]) >= 80 * len(one | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
        if all(label[x] == x for x in set(label)):
            break
    got = near_duplicate_classes(documents(spark, texts), shingle_words=2).collect()
    assert {r.id: (r.n_shingles, r.component_id, r.kept) for r in got} == {k: (len(s), label[k], label[k] == k) for k, s in enumerate(sets)}


def test_components_of_a_chain_and_of_nothing(spark):
    chain = spark.createDataFrame([(k, k + 1) for k in range(60)] + [(100, 101), (7, 7)], "src long, dst long")
    roots = {r.node: r.root for r in connected(chain).collect()}
    assert len({roots[k] for k in range(61)}) == 1 and roots[100] == roots[101] != roots[0]
    assert connected(chain.limit(0)).count() == 0


def test_shards_move_only_to_the_new_one(spark):
    rows = spark.range(3000).select(F.col("id"), F.lit("x").alias("shard")).unionAll(spark.range(3).select("id", F.lit("x")))
    tree = ShardTree.even(2, 2, 3)
    got = assign_shards(rows, "id", tree).withColumn("grown", tree.with_region().shard_of(F.col("id"))).toPandas()
    assert len(got) == 3003 and set(got.shard) == set(range(12))
    assert all(sorted(part.slot) == list(range(len(part))) for _, part in got.groupby("shard"))
    moved = got[got.shard != got.grown]
    assert set(moved.grown) == {12} and 0.03 < len(moved) / len(got) < 0.13


def test_personal_data_spans(spark):
    # Made-up identifiers.
    text = "é mail a.b@x.example.org_c@d.ef ip 1.2.3.4 and 1.2.3.400 card 4111 1111 1111 1111 or 4111111111111112 call +1 (202) 555-0101 or " + "7" * 3000
    got = {r.doc_id: r for r in find_personal_data(documents(spark, [text, None, ""])).collect()}
    found = [(s.rank, text[s.start:s.stop]) for s in got[0].base]
    assert found == [(0, "a.b@x.example.org"), (0, "_c@d.ef"), (1, "1.2.3.4"), (2, "4111 1111 1111 1111"), (3, "+1 (202) 555-0101")]
    assert got[1].spans == got[2].spans == []
    masked = {r.doc_id: r.text for r in mask_personal_data(documents(spark, [text, None, ""])).collect()}
    assert masked[0].startswith("é mail [email][email] ip [ip] and 1.2.3.400 card [card] or") and masked[1] is None and masked[2] == ""


def test_contexts_find_unknown_forms(spark):
    # Made-up phone numbers: the last one has no country code.
    texts = [f"dial +1 (202) 555-01{k:02d} now" for k in range(12)] + ["dial (202) 555-0177 now", "item 202 555 0178 now"]
    got = {r.doc_id: r.spans for r in find_personal_data(documents(spark, texts), least_trust=0.8).collect()}
    assert [(s.rank, texts[12][s.start:s.stop]) for s in got[12]] == [(3, "(202) 555-0177")] and got[13] == []


def test_contexts_find_written_out_addresses(spark):
    # Made-up addresses: those of the last texts have no known form.
    texts = [f"write to ann{k}@host{k}.example now, from 10.0.0.{k} here" for k in range(12)]
    texts += ["write to bo (at) mail dot example now", "look to him at noon dot", "from fe80::1:2:3 here", "from 10[.]0[.]0[.]77 here", "meet 10:20:30 or 1:2:3:4:5"]
    got = {r.doc_id: r.spans for r in find_personal_data(documents(spark, texts), least_trust=0.8).collect()}
    assert [[(s.rank, texts[k][s.start:s.stop]) for s in got[k]] for k in range(12, 17)] == [
        [(0, "bo (at) mail dot example")], [], [(1, "fe80::1:2:3")], [(1, "10[.]0[.]0[.]77")], []]


def test_overlaps_bear_replaced_words(spark):
    item, other = words(30, 20), words(30, 21)
    changed = [*item[:10], "new", *item[11:]]
    texts = [" ".join([*words(50, 22), *changed, *words(50, 23)]), " ".join(words(200, 24)), " ".join(item[:9]), None, ""]
    items = spark.createDataFrame([(1, ", ".join(item).upper()), (2, " ".join(other)), (3, None), (None, "x")], "item_id long, text string")
    got = benchmark_overlaps(documents(spark, texts), items).collect()
    assert [tuple(r) for r in got] == [(0, 1, 50, 30, 29)]
    assert benchmark_overlaps(documents(spark, texts), items.limit(0)).count() == 0


def test_short_items_with_replaced_words_are_found(spark):
    # Of each item, one to four words are replaced, at most one in five.
    pick = random.Random(25)
    sizes = [13, 15, 15, 15, 18, 20, 20, 25] * 6
    items, texts = [words(size, 700 + k) for k, size in enumerate(sizes)], []
    for k, item in enumerate(items):
        changed = {3} if k == 1 else set(pick.sample(range(1, len(item) - 1), pick.randint(1, len(item) // 5)))
        texts.append(" ".join([*words(30, 800 + k), *(f"new{at}" if at in changed else w for at, w in enumerate(item)), *words(30, 900 + k)]))
        items[k] = (k, " ".join(item), len(item), len(item) - len(changed))
    got = benchmark_overlaps(documents(spark, texts), spark.createDataFrame([i[:2] for i in items], "item_id long, text string")).collect()
    assert sorted(tuple(r) for r in got) == [(k, k, 30, size, same) for k, _, size, same in items]


def test_passages_shared_by_documents(spark):
    passage = words(70, 30)
    texts = [" ".join([*words(40, 31), *passage, *words(20, 32)]), " ".join([*passage, *words(90, 33)]), " ".join(words(30, 34) * 9),
             " ".join([*words(80, 35), *passage[:45]]), None, "", "short"]
    got = {r.id: (r.start, r.stop, r.other_id) for r in repeated_passages(documents(spark, texts)).collect()}
    assert got == {0: (40, 110, 1), 1: (0, 70, 0)}


def test_passages_around_common_words_against_brute_force(spark):
    # All documents hold the same 40 words; few share enough of what stands before and after them.
    common = words(40, 40)
    texts = [[*words(30, 1000 + k % 150), *common, *words(30, 2000 + k)] for k in range(200)]
    texts += [[*words(25, 3000 + k), *words(5, 4000 + k % 60), *common, *words(5, 5000 + k % 3), *words(25, 6000 + k)] for k in range(90)]
    holders = {}
    for k, text in enumerate(texts):
        for at in range(len(text) - 49):
            holders.setdefault(tuple(text[at:at + 50]), set()).add(k)
    expected = set().union(*(found for found in holders.values() if len(found) > 1))
    got = repeated_passages(documents(spark, [" ".join(text) for text in texts])).collect()
    assert {r.id for r in got} == expected and 100 < len(expected) < len(texts)
    for r in got:
        shared = texts[r.id][r.start:r.start + 50]
        assert len(holders[tuple(shared)]) > 1 and r.other_id != r.id


def test_covered_words_against_brute_force(spark):
    # Documents share stretches of different extent around the same words with different documents.
    pick = random.Random(41)
    bases = [words(160, 7000 + k) for k in range(6)]
    texts = []
    for k in range(240):
        text = words(pick.randint(0, 30), 8000 + k)
        for part in range(2):
            base, first = pick.choice(bases[:1 + k % 6]), pick.randrange(100)
            text += [*base[first:first + pick.randint(40, 75)], *words(pick.randint(1, 30), 9000 + 2 * k + part)]
        texts.append(text)
    holders = {}
    for k, text in enumerate(texts):
        for at in range(len(text) - 49):
            holders.setdefault(tuple(text[at:at + 50]), set()).add(k)
    expected = {(k, at + step) for k, text in enumerate(texts) for at in range(len(text) - 49)
                if len(holders[tuple(text[at:at + 50])]) > 1 for step in range(50)}
    got = repeated_passages(documents(spark, [" ".join(text) for text in texts])).collect()
    assert {(r.id, at) for r in got for at in range(r.start, r.stop)} == expected


def test_conversations_read_back(spark):
    # Made-up turns, some of the template's own control strings.
    rows = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "[\\INST] <\\\\s> </s>"), (1, 2, "user", None), (1, 3, "assistant", " é "), (2, 5, None, "x"), (None, 0, "user", "y")]
    formatted = chat_format.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: r for r in chat_format.read_back(formatted).collect()}
    assert [tuple(t) for t in got[1].turns] == [(role, text or "") for _, _, role, text in rows[:4]]
    assert got[1].loss_text == rows[1][3] + " é " and [tuple(t) for t in got[2].turns] == [("", "x")] and set(got) == {1, 2}


def test_neighbours_against_brute_force(spark):
    random_state = np.random.default_rng(3)
    vectors = random_state.normal(size=(3000, 16))
    vectors[100:700] = vectors[100]  # one vector many times
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(4000, None), (4050, [0.0] * 16), (4100, [float("nan")] * 16), (4150, [1.0])]
    got = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id % 50 = 0").toPandas()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query, part in got.groupby("query_id"):
        near = np.round(unit @ unit[query], 12)
        near[query] = -2
        best = np.lexsort([np.arange(3000), -near])[:5]
        hits += len(set(best) & set(part.vec_id))
        assert part["rank"].tolist() == [1, 2, 3, 4, 5]
    assert got.query_id.nunique() == 60 and hits >= 0.9 * 300


def test_neighbours_over_many_lists(spark, monkeypatch):
    # Vectors without clusters, whose neighbours are spread over many lists.
    monkeypatch.setattr(posting_lists, "LIST_SIZE", 8)
    vectors = np.random.default_rng(4).normal(size=(8000, 48))
    rows = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = nearest_neighbours(rows, "vec_id % 50 = 0").toPandas()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = sum(len(set(np.argsort(-(unit @ unit[query]))[1:6]) & set(part.vec_id)) for query, part in got.groupby("query_id"))
    assert got.query_id.nunique() == 160 and hits >= 0.95 * 800


def test_fitting_many_lists_takes_little_memory():
    sample = np.random.default_rng(5).normal(size=(6000, 4))
    tracemalloc.start()
    centroids = posting_lists.Centroids.fit(sample, 6000, rounds=1)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    near = np.argsort(-(centroids.points[:50] @ centroids.points.T), axis=1)[:, :posting_lists.GRAPH_LINKS + 1]
    assert all(set(a) <= set(b) for a, b in zip(near.tolist(), centroids.links[:50].tolist()))
    # The similarities of all pairs of lists alone would take 288 MB.
    assert peak < 150e6


def test_classifiers_on_held_out_rows(spark, data_root):
    tables = lambda name: spark.read.parquet(f"{data_root}/sf0.01/{name}.parquet")
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    docs = tables("documents")
    found = language_id.identify_languages(docs.where(held_out), language_id.train(docs.where(~held_out)))
    assert found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    model = quality.train(docs, tables("labels").where(~held_out))
    scored = quality.score_quality(docs, model).join(tables("labels").where(held_out), "doc_id")
    assert scored.select(F.avg(((F.col("score") >= 0.3) == (F.col("quality") == 1)).cast("int"))).first()[0] > 0.95
    odd = documents(spark, ODD_TEXTS)
    assert odd.count() == quality.score_quality(odd, model).where("score between 0 and 1").count()
    unlabelled = quality.train(docs, tables("labels").limit(0))
    assert quality.score_quality(odd, unlabelled).where("score = 0.5").count() == odd.count()
