from __future__ import annotations

import os
import random
import zlib
from functools import cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerline.llm.packing import cut_documents, fewest_possible, pack_lengths, place_pieces
from ledgerline.llm.token_files import open_token_file, read_token_files, write_token_files
from ledgerline.llm.tokens import encoder, tokenizer_file
from tests.llm.made import DOCUMENTS, frame, words

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
#: Made-up texts with every kind of white space, signs and letters beside each other.
ODD = ["", " ", "a  b", "\n\nx\n \ny ", "it's  don't\n'll",
       "á ́b ΑΣ ΣΑΣ.", "\x1c a\x1c b\x85c",
       "<|endoftext|> a", None, "語 Straße　x"]


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file(name))


def ids_of(name: str, text: str | None) -> list[int]:
    return [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, 2]


@pytest.mark.parametrize("name", FILES)
def test_word_by_word_encoding_equals_direct_encoding(name):
    rng = random.Random(2)
    texts = [t or "" for t in ODD] + ["".join(rng.choices("ab's \n\t\r\x85\xa0é́!1\x1d.,Σ", k=20))
                                      for _ in range(400)] + [" ".join(words(300, 5))]
    found = encoder(tokenizer_file(name), 2, "<u4").encode(texts)
    assert [np.frombuffer(x, "<u4").tolist() for x in found] == [ids_of(name, t) for t in texts]


@pytest.mark.parametrize("name", FILES)
def test_words_with_number_signs_or_split_letters_equal_direct_encoding(name):
    texts = ["5 km² of land", "CO₂", "x½", "İstanbul, İstanbul", "a① Ⅷ xⅧ.", "क़लम"]
    found = encoder(tokenizer_file(name), 2, "<u4").encode(texts)
    assert [np.frombuffer(x, "<u4").tolist() for x in found] == [ids_of(name, t) for t in texts]


def fewest_bins(items: list[int], size: int) -> int:
    best = len(items)

    def place(i: int, rooms: list[int]) -> None:
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(items):
            best = len(rooms)
            return
        for k, room in enumerate(rooms):
            if room >= items[i]:
                place(i + 1, [*rooms[:k], room - items[i], *rooms[k + 1:]])
        place(i + 1, [*rooms, size - items[i]])

    items.sort(reverse=True)
    place(0, [])
    return best


def test_packing_small_sets_is_optimal():
    rng = random.Random(1)
    cases = [(100, [60, 55, 50, 35, 25, 22, 20, 18, 15])]  # best fit takes 4 sequences, not 3
    for _ in range(600):
        size = rng.choice([7, 10, 20, 100])
        longest = rng.choice([size, size // 2])
        cases.append((size, [rng.randint(1 + size // 10, longest)
                             for _ in range(rng.randint(0, 10))]))
    for size, items in cases:
        plan, used = pack_lengths({x: items.count(x) for x in items}, size), []
        for filling, times in plan:
            assert sum(filling) <= size
            used += list(filling) * times
        assert sorted(used) == sorted(items)
        assert sum(times for _, times in plan) == fewest_bins(items, size)


def test_packing_many_pieces_comes_near_the_bound():
    rng = random.Random(8)
    counts = {x: rng.randint(1, 10**6) for x in range(1, 129)}
    used = dict.fromkeys(counts, 0)
    plan = pack_lengths(counts, 128)
    for filling, times in plan:
        for x in filling:
            used[x] += times
    assert used == counts
    assert sum(times for _, times in plan) <= 1.002 * fewest_possible(counts, 128)


def test_packed_pieces_hold_every_token_once(spark):
    texts = ODD + [" ".join(words(n, n)) for n in (3, 50, 900, 4000)] * 3
    pieces = cut_documents(frame(spark, texts).repartition(4), tokenizer_file(FILES[0]), size=256)
    rows = place_pieces(pieces, 256).collect()
    by_doc, by_sequence = {}, {}
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["piece"])):
        ids = np.frombuffer(bytes(r["tokens"]), "<u4").tolist()
        held = by_doc.setdefault(r["doc_id"], [])
        assert r["start"] == len(held) and r["length"] == len(ids)
        assert r["piece"] == 0 or len(ids) == 256
        held += ids
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert by_doc == {i: ids_of(FILES[0], t) for i, t in enumerate(texts)}
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    none = cut_documents(spark.createDataFrame([], DOCUMENTS), tokenizer_file(FILES[0]))
    assert place_pieces(none).count() == 0


def test_token_files_round_trip(spark, tmp_path):
    texts = ODD + [" ".join(words(n, n)) for n in (3, 50, 900)]
    docs = frame(spark, texts).repartition(3)
    files = write_token_files(docs, tokenizer_file(FILES[1]), f"file:{tmp_path}/out", length=64)
    want, start = [], 0
    for i, text in enumerate(texts):
        ids = ids_of(FILES[1], text)
        want.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, read_token_files(files).collect())) == want
    batch = open_token_file(files.orderBy("part").first()["path"]).get_batch(0)
    assert batch["input_ids"].type.list_size == batch["mask"].type.list_size == 64
    row = batch["input_ids"][0].values.to_numpy(zero_copy_only=True)
    assert row.tolist()[:3] == ids_of(FILES[1], texts[0])[:1] + ids_of(FILES[1], texts[1])[:1] + \
        ids_of(FILES[1], texts[2])[:1]
    none = write_token_files(spark.createDataFrame([], DOCUMENTS), tokenizer_file(FILES[1]),
                             f"file:{tmp_path}/none")
    assert read_token_files(none).count() == 0 and not os.path.exists(tmp_path / "none")
