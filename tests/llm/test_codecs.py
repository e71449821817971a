import io
import random
import zlib

import numpy as np
from sentencepiece import SentencePieceProcessor, SentencePieceTrainer
from tokenizers import Tokenizer

from ledgerlens.llm import sentencepiece_codec as sp
from ledgerlens.llm import token_files as tf
from tests.llm.odd_texts import ODD, documents


def best_score(codec, text, scores):
    """Highest total score by trying every piece at every position."""
    best = [0.0] + [float("-inf")] * len(text)
    for end in range(1, len(text) + 1):
        best[end] = best[end - 1] + codec.worst
        for start in range(max(0, end - 20), end):
            if text[start:end] in scores:
                best[end] = max(best[end], best[start] + scores[text[start:end]])
    return best[-1]


def test_pieces_decode_exactly(spark, vocabulary):
    model = sp.read_model(vocabulary("piece_bpe_32k.model"))
    docs = documents(spark, ODD)
    assert all(r.exact for r in sp.round_trip(docs, model).collect())
    decoded = {r.doc_id: r.text for r in sp.decode_pieces(sp.encode_texts(docs, model), model).collect()}
    assert decoded == dict(enumerate(ODD, 1))
    assert sp.round_trip(docs.where("false"), model).count() == 0


def test_ids_are_those_of_the_model(vocabulary):
    model = sp.read_model(vocabulary("piece_bpe_32k.model"))
    codec, model = sp.Codec(model), SentencePieceProcessor(model_proto=model)
    rng = random.Random(3)
    texts = [t for t in ODD if t and sp.SPACE not in t]
    texts += ["der Hund und die Katze", "  understanding   internationalisation", "naïve café 優勝 😀x", "a" * 999, "\n\n\tif (x) {"]
    texts += ["".join(rng.choice("aeinrst dhlu  \né優") for _ in range(rng.randint(1, 80))) for _ in range(2000)]
    for text in texts:
        assert codec.encode(text).tolist() == model.encode(text), text


def test_segmentation_has_the_best_score():
    rng, model = random.Random(4), io.BytesIO()
    parts = ["under", "stand", "ing", "inter", "nation", "al", "is", "ation", "the", "cat", "a", "b"]
    lines = [" ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(9)) for _ in range(500)]
    options = {"normalization_rule_name": "identity", "add_dummy_prefix": False, "remove_extra_whitespaces": False, "hard_vocab_limit": False}
    SentencePieceTrainer.train(sentence_iterator=iter(lines), model_writer=model, model_type="unigram", vocab_size=400, byte_fallback=True, minloglevel=2, **options)
    codec = sp.Codec(model.getvalue())
    assert not codec.ranked
    scores = {w: s for w, (_, s, _) in codec.automaton.items()}
    ids = {i: s for _, (_, s, i) in codec.automaton.items()}
    for text in ("understanding", " a  b   internationalisation", "naïve café 優勝 ▁x", " the cat"):
        got = codec.segment(text)
        characters = sum(1 for c in text if not any(c in w for w in scores))
        total = sum(ids.get(i, 0.0) for i in got) + characters * codec.worst
        assert abs(total - best_score(codec, text, scores)) < 1e-6
        assert codec.encode(text).tolist() == got


def test_token_files_match_the_tokenizer(spark, vocabulary, scratch_dir):
    path = vocabulary("byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        manifest = tf.write_token_files(documents(spark, ODD), file.read(), f"{scratch_dir}/ids")
    rows = sorted(tf.read_token_files(manifest, f"{scratch_dir}/ids", with_ids=True).collect())
    tokenizer, start = Tokenizer.from_file(path), 0
    for row, text in zip(rows, ODD, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert row.ids == ids and row.start == start and row.n_tokens == len(ids)
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_rows_of_one_id_are_written_in_order_of_their_texts(spark, vocabulary, scratch_dir):
    texts = [f"text {i:02}" for i in range(30)]
    docs = spark.createDataFrame([(5, t) for t in reversed(texts)], "doc_id long, text string").repartition(7)
    path = vocabulary("byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        manifest = tf.write_token_files(docs, file.read(), f"{scratch_dir}/same")
    rows = sorted(tf.read_token_files(manifest, f"{scratch_dir}/same", with_ids=True).collect(), key=lambda r: r.start)
    assert [Tokenizer.from_file(path).decode(r.ids[:-1]) for r in rows] == texts


def test_empty_table_writes_no_file(spark, vocabulary, scratch_dir):
    with open(vocabulary("byte_bpe_50k.json"), encoding="utf-8") as file:
        manifest = tf.write_token_files(documents(spark, ["x"]).where("false"), file.read(), f"{scratch_dir}/none")
    assert tf.read_token_files(manifest, f"{scratch_dir}/none").count() == 0


def test_blocks_hold_ids_of_every_length(scratch_dir):
    rng = np.random.default_rng(1)
    ids = np.concatenate([rng.integers(0, 300, 5000), np.arange(70_000), [2**24 + 5]]).astype("<u4")
    with open(f"{scratch_dir}/block", "wb") as file:
        file.write(tf.encode_block(np.array([7, 9]), np.array([10, len(ids) - 10]), ids))
    with open(f"{scratch_dir}/block", "rb") as file:
        ((doc_ids, counts, back),) = tf.read_blocks(file)
    assert doc_ids.tolist() == [7, 9] and counts.sum() == len(ids) and (back == ids).all()
