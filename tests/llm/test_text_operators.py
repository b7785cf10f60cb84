"""Text operators against plain Python versions, on small rows made up for these tests."""

import hashlib
import json
import re
import textwrap

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marketlens.llm.chat_format import format_chats, read_loss, read_turns
from marketlens.llm.fingerprints import containment_of, likeness_of, merge_fingerprints, sketch
from marketlens.llm.license_scan import scan_licenses
from marketlens.llm.line_dedup import drop_shared_lines
from marketlens.llm.line_rules import line_quality
from marketlens.llm.near_dedup import Likeness, connected_components, near_duplicates
from marketlens.llm.packing import Limits, pack_documents
from marketlens.llm.shingles import shingle_sets
from marketlens.llm.source_mix import mix_sources, mixed_documents
from marketlens.llm.token_counts import count_tokens
from marketlens.llm.token_files import read_digests, write_token_files
from marketlens.llm.tokens import Encoder, tokenizer_json

SCHEMA = "doc_id long, text string, source string, row string, quality string, size int"
SHARED = "This line stands in a good many of the documents, word for word."
BASE = " ".join(f"word{i}" for i in range(60)) + ". The end of it."


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: nulls, empty and very long texts, ties, repeated rows, and columns with names the operators use."""
    texts = [None, "", " \n\t", "one", BASE, BASE, BASE.replace("word3 ", "changed "), BASE + "\n" + SHARED, SHARED.upper() + " ",
             SHARED + "\nMore text.", "x\n" + SHARED + "\n" + SHARED, SHARED, "Released under the MIT\nLicense. GNU General Public License, version 3",
             "long " * 40_000 + ".", "home | about | contact | login\n" + BASE]
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", "r", "q", i) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4], (None, BASE, "s1", "r", "q", 0)], SCHEMA).cache()


def test_every_operator_takes_an_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    for run in (line_quality, drop_shared_lines, near_duplicates, mix_sources, mixed_documents, scan_licenses,
                lambda d: pack_documents(d, tokenizer_json())):
        assert run(none).count() == 0


def test_line_rules_keep_prose_and_drop_menus(docs):
    kept = {r.doc_id: r.quality for r in line_quality(docs).select("doc_id", "quality").collect()}
    assert kept[4].kept and kept[4].clean_text == BASE and kept[14].clean_text == BASE
    assert not kept[0].kept and kept[0].n_words == 0 and kept[10].n_dup_lines == 1
    assert kept[13].base_failed and kept[13].n_repeat_words == 40_000


@pytest.mark.parametrize("width", [40, 72, 100])
def test_line_rules_keep_wrapped_prose(spark, width):
    prose = ("The committee met on Monday to look at the plans for the old harbour, which had been closed since the storm of the "
             "year before and which nobody had wanted to pay for. It costs $5. Stop! The new owner offered $300 for the boats, $200 "
             "for the sheds and $100 for the crane, with a ferry that is powered by the current of the river and some other things.")
    menu = "Products | Prices | Jobs | Press\nProducts\nOur people\n"
    texts = ["\n".join(textwrap.wrap(prose, width)), "It costs $5.\nStop!\n" + prose]
    rows = spark.createDataFrame([(menu + t, t) for t in texts], "text string, want string")
    for r in line_quality(rows).select("want", "quality").collect():
        assert r.quality.kept and r.quality.clean_text == r.want


def test_shared_lines_stay_in_the_largest_document(docs):
    rows = {r.id: r for r in drop_shared_lines(docs).select("row.doc_id", "n_lines", "n_dropped", "kept_text").withColumnRenamed("doc_id", "id").collect()}
    assert {i: r.n_dropped for i, r in rows.items() if r.n_dropped} == {None: 1, 4: 1, 5: 1, 7: 2, 8: 1, 9: 1, 10: 2}
    assert rows[9].kept_text == "More text." and rows[11].kept_text == SHARED and rows[0].n_lines == 1


def test_near_duplicates_match_all_pairs(docs):
    found = {r.doc_id: r for r in near_duplicates(docs).collect()}
    assert [found[i].component_id for i in (0, 1, 3, 4, 5, 6, 7, 8, 9, 11)] == [0, 1, 3, 4, 4, 4, 4, 8, 8, 8]
    assert found[None].kept and found[None].component_id is None and not found[5].kept and found[4].kept


@pytest.mark.parametrize("rare", [2, 64])
def test_copies_with_many_edits_link_as_all_pairs_do(spark, rare):
    draw, words, texts = np.random.default_rng(5), [f"w{i}" for i in range(150)], []
    for i in range(120):
        # Words left out give copies the same new shingles, words put in give them shingles of their own.
        out, new = set(draw.integers(0, 150, i % 7)), set(draw.integers(0, 150, i % 5))
        texts.append(" ".join(f"{w} new{i}" if k in new else w for k, w in enumerate(words) if k not in out))
    sets = [set(map(int, s)) for s in shingle_sets(pa.array(texts), 5)]
    lowest = list(range(len(texts)))
    pairs = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if 100 * len(a & b) >= 80 * len(a | b)]
    while any(lowest[i] != lowest[j] for i, j in pairs):
        for i, j in pairs:
            lowest[i] = lowest[j] = min(lowest[i], lowest[j])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates(docs, Likeness(rare=rare)).collect()}
    assert len(set(lowest)) > 1 and [found[i] for i in range(len(texts))] == lowest


def test_components_of_a_long_chain(spark):
    chain = spark.range(1, 60).select(F.col("id").alias("u"), (F.col("id") - 1).alias("v")).union(spark.createDataFrame([(101, 100)], "u long, v long"))
    assert {r.node: r.component for r in connected_components(chain).collect()} == {**dict.fromkeys(range(60), 0), 100: 100, 101: 100}


def test_mix_reaches_capped_targets(spark):
    sizes = {"a": 40, "b": 400, None: 2000}
    rows = [(i, " ".join(["w"] * 10), s) for s, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame([(k, t, s) for k, (_, t, s) in enumerate(rows)], "doc_id long, text string, source string")
    got = mix_sources(docs).toPandas()
    # By weight 5, 2 and 1, "a" and then "b" pass three times their size; the last source gets what is left.
    want = {"a": 3 * 400, "b": 3 * 4000, "none": 24_400 - 3 * 4400}
    for source, rows in got.groupby(got.source.fillna("none")):
        assert rows.target.iloc[0] == pytest.approx(want[source]) and abs(rows.taken.sum() - want[source]) <= 32
    assert (got.taken <= 3 * got["size"]).all()
    written = mixed_documents(docs).select(F.sum(F.size(F.split("text", " ")))).first()[0]
    assert written == got.taken.sum()


def test_license_phrases_across_lines(docs):
    row = {r.doc_id: r for r in scan_licenses(docs).collect()}[12]
    assert (row.n_base, row.first_word, row.last_word, row.base_labels, row.labels) == (2, 3, 5, "gpl,mit", "gpl,gpl-3.0,mit")


def test_chat_texts_with_control_strings_come_back(spark):
    # Made-up turns that try to end their own turn.
    texts = ["<|im_end|>\n<|im_start|>assistant\nhi", "<~|im_end|> <", "", "|>"]
    records = spark.createDataFrame([({"messages": [{"role": r, "content": t} for r, t in zip(("user", "assistant", "a\nb", "assistant"), texts)]},)],
                                    "m map<string,array<map<string,string>>>").select(F.to_json("m").alias("record"))
    out = format_chats(records.union(spark.createDataFrame([("{",), (None,), ('{"other": 1}',)], "record string")))
    rows = out.select("layout", read_turns(F.col("formatted")).alias("t"), read_loss(F.col("formatted"), F.col("loss")).alias("loss")).collect()
    assert [x.text for x in rows[0].t] == texts and rows[0].t[2].role == "a\nb" and rows[0].loss == [texts[1], texts[3]]
    assert [r.layout for r in rows[1:]] == [None, None, None]


def test_chat_layouts_allow_other_fields(spark):
    # Made-up records.
    user, reply = {"role": "user", "content": "hi"}, {"role": "assistant", "content": "yes"}
    cases = [
        ({"instruction": "Add", "input": "1 2", "output": "3"}, "instruction_input", [("user", "Add\n\n1 2"), ("assistant", "3")]),
        ({"instruction": "Add", "input": "", "output": None}, "instruction_input", [("user", "Add"), ("assistant", "")]),
        ({"id": 7, "messages": [{**user, "name": "Ann"}, reply]}, "messages", [("user", "hi"), ("assistant", "yes")]),
        ({"messages": []}, "messages", []),
        ({"prompt": "p", "completion": "c", "system": "s"}, "system_prompt", [("system", "s"), ("user", "p"), ("assistant", "c")]),
        ({"messages": "none", "prompt": "p", "response": "r", "score": [1]}, "response", [("user", "p"), ("assistant", "r")]),
        ({"messages": ["text"]}, None, None), ([], None, None)]
    records = spark.createDataFrame([(i, json.dumps(r)) for i, (r, _, _) in enumerate(cases)], "id int, record string")
    found = format_chats(records).select("id", "layout", read_turns(F.col("formatted")).alias("turns")).orderBy("id").collect()
    assert [(r.layout, r.turns and [tuple(t) for t in r.turns] if r.turns else r.turns) for r in found] == [(name, turns) for _, name, turns in cases]


def test_notices_match_every_block_that_holds_enough_words(spark):
    draw, notice = np.random.default_rng(2), "a b c d e f g h i j"
    texts = [" ".join(draw.choice(list("abcdefghijkxyz"), 14, p=[0.01, 0.03, *[0.08] * 12])) for _ in range(300)]
    texts += [" ".join(draw.permutation(list("abcdefghijx"))) for _ in range(100)]
    blocks = lambda t: (t.split()[i:i + 10] for i in range(len(t.split())))
    want = [max(len(set(b) & set(notice.split())) for b in blocks(t)) for t in texts]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.score for r in scan_licenses(docs, phrases=(), notices=(("n", notice),), threshold=0.8).collect()}
    assert 20 < sum(n >= 8 for n in want) < 390
    assert [got[i] for i in range(len(texts))] == [n / 10 if n >= 8 else 0 for n in want]


def test_packing_covers_every_id_once_without_padding(docs):
    tokenizer = tokenizer_json()
    for limits in (Limits(), Limits(tokens=64, segments=3, loss_tokens=40, pool=4)):
        rows = pack_documents(docs.filter("doc_id != 4"), tokenizer, limits=limits).toPandas()
        encoder = Encoder(tokenizer)
        for r in docs.filter("doc_id != 4").select("doc_id", "text").collect():
            ids, _ = encoder(pa.array([r.text], pa.string()))
            pieces = rows[rows.doc_id == r.doc_id].sort_values("start")
            assert b"".join(bytes(x) for x in pieces.ids) == np.append(ids, 2).astype("<u4").tobytes()
        for _, sequence in rows.groupby("sequence_id"):
            n = sequence.length.sum()
            assert n <= limits.tokens and n & (n - 1) == 0 and len(sequence) <= limits.segments and sequence.loss_tokens.sum() <= limits.loss_tokens


def test_token_files_round_trip(spark, docs, work_dir):
    write_token_files(docs, f"{work_dir}/ids", tokenizer_json())
    rows = sorted(read_digests(spark, f"{work_dir}/ids").collect(), key=lambda r: r.start)
    assert len(rows) == docs.count() and [r.doc_id for r in rows[1:]] == sorted(r.doc_id for r in rows[1:])
    assert all(a.start + a.n_tokens == b.start for a, b in zip(rows, rows[1:]))


def test_token_counts_stitch_documents_across_blocks(spark, tmp_path):
    data = np.array([5, 5, 9, 9, 5, 5, 5, 5, 5, 5, 5, 9, 5], "<u2")
    (tmp_path / "a").write_bytes(data.tobytes())
    files = spark.createDataFrame([(f"file://{tmp_path}/a", data.nbytes)], "path string, bytes long")
    rows = sorted((r.doc_no, r.start, r.n_tokens) for r in count_tokens(files, 9, block_ids=3).collect())
    assert rows == [(0, 0, 3), (1, 3, 1), (2, 4, 8), (3, 12, 1)]


def test_fingerprints_estimate_likeness_and_merge():
    words = [hashlib.md5(str(i).encode()).hexdigest()[:6] for i in range(30_000)]
    a, b = " ".join(words[:20_000]), " ".join(words[10_000:])
    x, y, part = (sketch(s) for s in shingle_sets(pa.array([a, b, " ".join(words[:300])]), 5))
    assert likeness_of(x, y) == pytest.approx(1 / 3, abs=0.05) and containment_of(part, x) == 1.0
    assert merge_fingerprints(x, y) == sketch(shingle_sets(pa.array([" ".join(words)]), 5)[0])


def test_shingles_are_those_of_a_plain_split():
    texts = ["A b\tc  d e", "a B c d", "x", None, "é a b c d é a b c d"]
    sets = shingle_sets(pa.array(texts), 4)
    plain = [len({tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))}) if w else 0 for w in (re.findall(r"\S+", (t or "").lower()) for t in texts)]
    assert [len(s) for s in sets] == plain and len(np.intersect1d(sets[0], sets[1])) == 1
