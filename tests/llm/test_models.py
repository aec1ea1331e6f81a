"""The language model, byte-level BPE, main texts and the whole pipeline."""

import collections
import hashlib
import math
import os
import random

import numpy as np
import pytest
import tiktoken
from llm.rows import DOCS, documents

import corpus_pipeline
from crashlens.llm import byte_bpe, dom, language_model, main_text, rolling


def test_encoding_equals_the_public_encoder(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = byte_bpe.read_vocabulary(spark, path)
    vocabulary = {t: i for i, t in enumerate(byte_bpe.read_ranks(ranks))}
    public = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=vocabulary, special_tokens={})
    codec = byte_bpe.Codec(ranks)
    for text in [*(d[1] or "" for d in DOCS), "<|endoftext|> ▁\x00\x01", "a" * 5000, " " * 70 + "x\n \n"]:
        assert codec.encode(text) == public.encode_ordinary(text)
        assert codec.decode(codec.encode(text)) == text.encode()
    rows = byte_bpe.encode_texts(documents(spark), ranks).collect()
    assert sorted(len(r.ids) for r in rows) == sorted(len(public.encode_ordinary(d[1] or "")) for d in DOCS)
    assert byte_bpe.encode_texts(documents(spark, []), ranks).count() == 0
    tokens = byte_bpe.encode_texts(documents(spark), ranks, verify=True)
    texts = [r.text for r in byte_bpe.decode_tokens(tokens, ranks).collect()]
    assert sorted(texts) == sorted(d[1] or "" for d in DOCS)
    trips = byte_bpe.round_trips(documents(spark), ranks).collect()
    for r, (doc_id, text, *_) in zip(trips, DOCS):
        ids = public.encode_ordinary(text or "")
        digests = [hashlib.sha256(b).hexdigest() for b in (",".join(map(str, ids)).encode(), (text or "").encode())]
        assert tuple(r) == (doc_id, len(ids), *digests)


def test_probabilities_sum_to_one(spark):
    texts = ["the cat sat on the mat", "the dog sat on a cat", "a cat and the dog", "the the the", None, ""] * 2
    model = language_model.train(documents(spark, [(i, t, "en", "a") for i, t in enumerate(texts)]))
    words = sorted({w for t in texts for w in (t or "").split()})
    assert model.n_words == len(words) + 1 and model.n_tokens == sum(len((t or "").split()) + 1 for t in texts)
    for context in ("the", "sat", "mat"):
        pairs = [*(f"{context} {w}" for w in words), f"{context}", f"{context} unseen"]
        total = 0.0
        for pair in pairs:
            hashes, lengths = language_model._tokens([pair.encode()])
            ids, counts = model.word_ids(hashes)
            total += 10 ** language_model._log_probabilities(model, ids, counts, lengths)[1]
        assert total == pytest.approx(1.0)
    scores = language_model.score(documents(spark), model).collect()
    assert len(scores) == len(DOCS) and all(np.isfinite(r.score) for r in scores)


def _direct_log_probability(tokens, training):
    """Interpolated modified Kneser-Ney written down from its formulas, on counters."""
    pairs = collections.Counter(p for t in training for p in zip(["<start>", *t], t))
    uses = collections.Counter(v for t in training for v in ["<start>", *t[:-1]])
    before = collections.Counter(w for _, w in pairs)
    words = {w for t in training for w in t}

    def discounts(counts):
        n = [sum(c == k for c in counts) for k in (1, 2, 3, 4)]
        out = []
        for k in (1, 2, 3):
            d = k - (k + 1) * n[0] / (n[0] + 2 * n[1]) * n[k] / n[k - 1] if n[0] and n[k - 1] else 0
            out.append(d if 0 < d < k else k / 2)
        return lambda c: out[min(c, 3) - 1] if c else 0

    pair_discount, word_discount = discounts(pairs.values()), discounts(before.values())

    def alone(w):
        spare = sum(word_discount(c) for c in before.values()) / len(pairs)
        return (before[w] - word_discount(before[w])) / len(pairs) + spare / (len(words) + 1)

    total = 0
    for v, w in zip(["<start>", *tokens], tokens):
        p = alone(w)
        if uses[v]:
            held_back = sum(pair_discount(c) for (a, _), c in pairs.items() if a == v)
            p = (pairs[v, w] - pair_discount(pairs[v, w]) + held_back * p) / uses[v]
        total += math.log10(p)
    return total


def test_scores_equal_a_direct_calculation(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choices("abcdefgh", range(8, 0, -1), k=rng.randrange(12))) for _ in range(60)]
    model = language_model.train(documents(spark, [(i, t, "en", "a") for i, t in enumerate(texts)]))
    training = [[*t.split(), "<end>"] for t in texts]
    counts = collections.Counter(w for t in training for w in t)
    unseen = ["a b zz a", "zz", "", "H a  B\nc", "h h h h"]
    for r in language_model.score(documents(spark, [(i, t, "en", "a") for i, t in enumerate(texts + unseen)]), model).collect():
        tokens = [*(texts + unseen)[r.doc_id].lower().split(), "<end>"]
        base = sum(math.log10((counts[w] + 1) / (counts.total() + len(counts) + 1)) for w in tokens)
        assert r.base_score == pytest.approx(base) and r.n_known == sum(w in counts for w in tokens)
        assert r.score == pytest.approx(_direct_log_probability(tokens, training))


def test_model_without_texts(spark):
    model = language_model.train(documents(spark, []))
    assert all(r.n_known == 0 and np.isfinite(r.score) for r in language_model.score(documents(spark), model).collect())


def test_mixing_of_hashes_can_be_undone():
    numbers = np.array([0, 1, 2**63, 2**64 - 1, 12345678901234567890], np.uint64)
    assert (rolling.unmixed(rolling.mixed(numbers)) == numbers).all()


def test_main_text_without_its_surroundings(spark):
    prose = "A long sentence on the subject, with commas, which goes on. Another one follows, as prose does."
    page = (
        f"<html><head><title>T</title></head><body><nav><a href=x>Home</a></nav><article><h1>Title</h1><p>{prose}"
        f"<p><b>{prose} &amp; more</p></article><footer>Footer text</footer>"
    )
    blog = (
        f"<div class=menu><li><a>Menu</a></div><div class='post content'><p>{prose}</p><p>{prose}</p></div>"
        f"<div class=comments><p>Reader says: {prose}</p></div><div class='cookie notice'>We use cookies.</div>"
        "<script>var x = '<p>no</p>';</script>"
    )
    rows = [(i, page) for i in range(80)] + [(100, blog), (101, None), (102, ""), (102, "Only  text"), (None, "<p")]
    pages = spark.createDataFrame(rows, "page_id long, html string")
    got = main_text.extract(pages, main_text.train(pages, examples=60)).collect()
    texts = {r.page_id: r.text for r in got if r.page_id != 102}
    assert texts[0] == f"Title\n\n{prose}\n\n{prose} & more"
    assert texts[100] == f"{prose}\n\n{prose}"
    assert texts[101] == "" and {r.text for r in got if r.page_id == 102} == {"", "Only text"}
    assert len(got) == len(rows)
    assert main_text.train(pages.where("page_id > 100")) is None


def test_deeply_nested_pages(spark):
    # Made-up page: text in 5,000 elements, one inside the other.
    nested = "<article>A sentence of the article, with a comma.<div>" + "<div>x" * 5000 + "</article>"
    pages = spark.createDataFrame([(i, nested) for i in range(3)], "page_id long, html string")
    got = main_text.extract(pages, main_text.train(pages, examples=3, variants=2, trees=2)).collect()
    assert len(got) == 3


@pytest.mark.parametrize("unseen", [
    "<select><option>A<option>B</select>",
    "<select><optgroup label=x><option>A<optgroup label=y><option>B</select>",
    "<datalist><option>A<option>B</datalist>",
    "<svg><svg><text>A</text></svg><text>B</text></svg>",
    "<button>A<button>B</button>",
    "<head><title>A</title><meta name=b>",
])
def test_text_after_unseen_elements_stays(unseen):
    root = dom.parse(f"{unseen}<p>Text</p>")
    seen = [(m.node.tag, m.parent, m.node.parts) for m in dom.walk(root) if m.node.tag != "body"]
    assert seen == [("p", 0, ["Text"])]
    assert not "".join(p for p in root.parts if isinstance(p, str)).strip()


def test_rare_pages_that_mark_their_text_are_found(spark):
    plain = "<div>Some text</div><script>'<article>'</script><!-- <main> -->"
    rows = [(i, "<ARTICLE class=a><p>Some text, and more</p></ARTICLE>" if i % 100 == 0 else plain) for i in range(300)]
    pages = spark.createDataFrame(rows, "page_id long, html string")
    found = main_text.training_nodes(pages, 3, 1, "page_id", "html").count()
    assert found == main_text.training_nodes(pages.where("page_id % 100 = 0"), 3, 1, "page_id", "html").count() > 0


def test_pipeline_keeps_columns_and_ends_in_tokens(spark, base_dir):
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, base_dir).columns == docs.columns, name
    tokens = corpus_pipeline.run(spark, base_dir)
    assert tokens.columns == ["doc_id", "ids"] and tokens.count() > 0
