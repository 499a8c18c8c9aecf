"""Token ids: equal to the tokenizer's own on whole texts, and exact round trips."""

import io
import os
import random
import zlib

import numpy as np
import pytest

from storelens.llm import packing, token_files, unigram, word_codes
from storelens.session import Scratch

# Made-up texts with characters that split, join or look like special tokens.
TEXTS = ["It's 12 o'clock, isn't it?", "ÉTÉ été ΣΑΣ İ", "a b c\x1cd \x01 \x01\x01", "<|endoftext|> <|ENDOFTEXT|>x",
         "日本語 😀😀 ▁ ▁a", "x" * 20_000, " \t\n", "", None, "word " * 9000, "two  blanks \r\n end "]


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def whole_ids(tokenizer_path):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(tokenizer_path)
    return [np.array([*whole.encode(t or "", add_special_tokens=False).ids, 2], "<u4") for t in TEXTS]


def test_words_coded_apart_equal_the_tokenizer(tokenizer_path):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(tokenizer_path)
    words = ["Word", "word,", "DON'T", "'S", "it's", "a''", "x!?)", "a0", "0", "0,", "Été", "K\u0301", "end\x01", "a_b", "_", "_a", "zz<|", "ſt"]
    for some in (words, words[:1], words[8:9], [w for w in words if "\x01" not in w]):
        with open(tokenizer_path, encoding="utf-8") as file:
            coded = word_codes.word_coder(file.read())([w.encode() for w in some])
        assert [np.frombuffer(c, "<u4").tolist() for c in coded] == [whole.encode(w, add_special_tokens=False).ids for w in some]


def test_pieces_cover_every_document(documents, tokenizer_path, whole_ids):
    rows = packing.pack_documents(documents(TEXTS), tokenizer_path, 512).collect()
    for i, ids in enumerate(whole_ids):
        pieces = sorted((r["start"], bytes(r["ids"])) for r in rows if r["doc_id"] == i)
        assert b"".join(p for _, p in pieces) == ids.tobytes()
    sequences = {}
    for r in sorted(rows, key=lambda r: r["offset"]):
        assert r["offset"] == sequences.get(r["sequence_id"], 0)
        sequences[r["sequence_id"]] = r["offset"] + len(r["ids"]) // 4
    assert max(sequences.values()) <= 512


def test_differencing_gives_near_equal_windows():
    draw = random.Random(2)
    sizes = [draw.randrange(1, 4096) for _ in range(1000)]
    windows = packing.pack_rests(sizes, 4096)
    assert sorted(i for w in windows for i in w) == list(range(1000))
    sums = [sum(sizes[i] for i in w) for w in windows]
    assert max(sums) <= 4096 and sum(sums) / len(sums) > 0.97 * 4096
    assert packing.pack_rests([4095, 4095, 3], 4096) and packing.pack_rests([7], 4096) == [[0]]


def test_token_files_round_trip(spark, documents, tokenizer_path, whole_ids):
    files = token_files.write_token_files(documents(TEXTS), tokenizer_path, Scratch(spark, "test"))
    rows = sorted(token_files.read_documents(files).collect())
    starts = np.cumsum([0, *map(len, whole_ids)])
    assert [tuple(r) for r in rows] == [(i, starts[i], len(ids), zlib.crc32(ids)) for i, ids in enumerate(whole_ids)]


@pytest.mark.parametrize("ids", [[5], [0, 2**32 - 1], [7] * 1000, list(range(1000)) + [2**31] * 24])
def test_blocks(ids):
    block = np.array(ids, "<u4")
    assert (token_files.unpack_block(token_files.pack_block(block)) == block).all()


def test_any_block_can_be_read_alone(tmp_path):
    from pyarrow import fs

    ids = np.random.default_rng(0).integers(50_000, size=5000).astype("<u4")
    place, path = fs.LocalFileSystem(), str(tmp_path / "a.ids")
    writer = token_files.TokenWriter(place.open_output_stream(path))
    writer.add(1, ids[:1500].tobytes())
    writer.add(None, ids[1500:].tobytes())
    writer.close()
    with place.open_input_file(path) as file:
        assert (token_files.TokenReader(file).block(3) == ids[3072:4096]).all()


def test_unigram_round_trip_and_best_score(spark, documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = unigram.encode_pieces(documents(TEXTS), path)
    decoded = {r["doc_id"]: r["text"] for r in unigram.decode_pieces(encoded, path).collect()}
    assert [decoded[i] for i in range(len(TEXTS))] == [t or "" for t in TEXTS]

    with open(path, "rb") as file:
        pieces = unigram.Pieces(file.read())
    known = {t: s for i, (t, s) in enumerate(zip(pieces.text, pieces.scores, strict=True)) if t and i not in set(pieces.bytes.tolist())}
    for word in ["unbelievable", "straße", "x" * 40, "日本x", "a"]:
        text, best = " " + word, [0.0]
        for end in range(1, len(text) + 1):
            ways = [best[a] + known[text[a:end].encode()] for a in range(end) if text[a:end].encode() in known]
            best.append(max([*ways, best[end - 1] + len(text[end - 1].encode()) * pieces.byte_score]))
        ids = np.frombuffer(pieces.encode_words([word.encode()])[0], "<i4")
        assert pieces.scores[ids].sum() == pytest.approx(best[-1])


def test_whole_texts_with_runs_of_blanks_have_the_best_score(documents):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        pieces = unigram.Pieces(file.read())
    model = SentencePieceProcessor(model_file=path)
    plain = [i for i in range(model.get_piece_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    known = {model.id_to_piece(i).replace("▁", " ").encode(): -np.log(unigram.RANK_OFFSET - model.get_score(i)) for i in plain}
    texts = ["if x:\n    return y", "if x:    return y", "a  b", "   a ", " ", "  ", "a" + " " * 40, "name      sum\nüx          12", "▁  ▁▁   ▁a", "no runs"]
    rows = {r["doc_id"]: r for r in unigram.decode_pieces(unigram.encode_pieces(documents(texts), path), path).collect()}
    for i, whole in enumerate(texts):
        text, best = " " + whole, [0.0]
        for end in range(1, len(text) + 1):
            ways = [best[a] + known[text[a:end].encode()] for a in range(end) if text[a:end].encode() in known]
            best.append(max([*ways, best[end - 1] + len(text[end - 1].encode()) * pieces.byte_score]))
        assert rows[i]["text"] == whole
        assert rows[i]["log_score"] == pytest.approx(best[-1])
