"""Byte-level BPE and packing: the tokenizer library's own ids, exact round trips, gapless sequences."""

import base64
import os
import random

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from heatcast.llm import byte_bpe
from heatcast.llm.packing import OpenSequences, cut_points, pack_documents

FOLDER = os.environ["TOKENIZER_DIR"]
TEXTS = ["", "The cat's  hat\n\n isn't 12½ km²!", "é😀日本語 \x1c x", "<|endoftext|>", " " * 50 + "x", "=" * 99, "a\r\nb",
         "long words " * 30_000]


@pytest.fixture(scope="module")
def from_json():
    return byte_bpe.read_tokenizer(os.path.join(FOLDER, "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def from_ranks():
    return byte_bpe.read_tokenizer(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"))


def random_texts(n):
    rng = random.Random(5)
    parts = ["a", "aa", "=", "-", " ", "\n", "\t", "_", "1", "é", "ß", "'s", "'", ".", "the", "ing", "日", "😀", "\xa0"]
    return ["".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(n)]


def split(encoder, texts):
    ids, counts = encoder.encode(texts)
    return [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])]


def test_rank_file_gives_the_ids_of_ranked_merging(from_ranks):
    with open(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, file)}
    expected = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = TEXTS + random_texts(3000) + [f"a{chr(c)}1 {chr(c)}{chr(c)}'s" for c in range(0x3000)]
    assert split(byte_bpe.Encoder(from_ranks), texts) == [expected.encode_ordinary(t) for t in texts]


def test_json_file_gives_the_library_ids(from_json):
    library = Tokenizer.from_str(from_json)
    library.encode_special_tokens = True
    texts = TEXTS + random_texts(3000)
    assert split(byte_bpe.Encoder(from_json), texts) == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_round_trip_keeps_every_byte_and_extra_columns(spark, from_ranks):
    rows = [(i, t, "kept") for i, t in enumerate([*TEXTS, None])]
    df = spark.createDataFrame(rows, "ids long, text string, decoded string")
    coded = df.withColumn("codes", byte_bpe.encode_text("text", from_ranks))
    back = coded.withColumn("back", byte_bpe.decode_ids("codes", from_ranks)).collect()
    assert [bytes(r.back).decode() for r in sorted(back, key=lambda r: r.ids)] == [*TEXTS, ""]
    assert {r.decoded for r in back} == {"kept"}
    assert df.limit(0).select(byte_bpe.encode_text("text", from_ranks)).collect() == []


def test_split_characters_and_offsets(from_ranks):
    text = "a 😀日 end"
    ids = byte_bpe.Encoder(from_ranks).encode([text])[0]
    assert "".join(byte_bpe.decode_text([ids[i:i + 1] for i in range(len(ids))], from_ranks)) == text
    assert "�" in "".join(byte_bpe.decode_text([ids[:2]], from_ranks))
    offsets = byte_bpe.token_offsets(text, ids, from_ranks)
    assert offsets[0].tolist() == [0, 1] and offsets[-1].tolist() == [4, 8]
    assert (offsets[1:, 0] <= offsets[:-1, 1]).all()


def test_open_sequences_match_a_plain_search():
    rng = random.Random(1)
    fast, rooms = OpenSequences(50, 8), {}
    for _ in range(3000):
        length = rng.randint(1, 50)
        sequence, offset = fast.place(length)
        fitting = [room for room in rooms.values() if room >= length]
        assert 50 - offset == min(fitting, default=50)
        assert rooms.pop(sequence, 50) == 50 - offset
        if left := 50 - offset - length:
            rooms[sequence] = left
        if len(rooms) > 8:
            still_open = {s for waiting in fast._by_room.values() for s in waiting}
            closed = rooms.keys() - still_open
            assert [rooms[s] for s in closed] == [min(rooms.values())]
            del rooms[closed.pop()]


def test_only_the_first_piece_is_shorter():
    document, number, start, length = cut_points(np.array([1, 10, 25, 20]), 10)
    assert document.tolist() == [0, 1, 2, 2, 2, 3, 3]
    assert start.tolist() == [0, 0, 0, 5, 15, 0, 10] and length.tolist() == [1, 10, 5, 10, 10, 10, 10]


def test_sequences_are_gapless_and_hold_every_id(spark, from_json):
    rows = [(i, t, 0) for i, t in enumerate([*TEXTS, None, TEXTS[1], *random_texts(300)])] + [(None, "no id", 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, length int").repartition(3)
    packed = pack_documents(df, from_json, capacity=256).toPandas()
    library = Tokenizer.from_str(from_json)
    library.encode_special_tokens = True
    for key, text, _ in rows[:20]:
        mine = packed[packed.doc_id == key].sort_values("piece")
        ids = np.frombuffer(b"".join(mine["ids"]), "<u4").tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert mine.start.tolist() == (mine.length.cumsum() - mine.length).tolist()
        assert (mine.length.iloc[1:] == 256).all()
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == (sequence.length.cumsum() - sequence.length).tolist()
        assert sequence.length.sum() <= 256
    assert packed.sequence_id.nunique() <= packed.length.sum() / 256 * 1.02 + 3
    assert pack_documents(df.limit(0), from_json).collect() == []
