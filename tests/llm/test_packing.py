import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np

import corpus_pipeline
from changelake.llm.packing import best_fit_plan, load_encoder, packed


def one_by_one(lengths, capacity):
    left = []
    for n in sorted(lengths, reverse=True):
        fits = [i for i, c in enumerate(left) if c >= n]
        if fits:
            left[min(fits, key=left.__getitem__)] -= n
        else:
            left.append(capacity - n)
    return sorted(left)


def test_plan_fills_the_bins_of_best_fit_decreasing():
    r = random.Random(4)
    for _ in range(300):
        capacity = r.randint(1, 40)
        counts = Counter(r.randint(1, capacity) for _ in range(r.randint(0, 60)))
        bins = defaultdict(list)
        for length, rank, first, per, offset in (plan := best_fit_plan(counts, capacity)).tolist():
            later = [p[1] for p in plan.tolist() if p[0] == length and p[1] > rank]
            for nth in range(min([*later, counts[length]]) - rank):
                bins[first + nth // per].append((offset + nth % per * length, length))
        for pieces in bins.values():
            pieces.sort()
            assert all(a + n == b for (a, n), (b, _) in zip(pieces, pieces[1:])) and pieces[0][0] == 0
        assert sorted(capacity - sum(n for _, n in p) for p in bins.values()) == one_by_one(counts.elements(), capacity)


def test_sequences_give_the_documents_back(odd_docs, no_docs, odd_rows):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    rows = packed(odd_docs, folder, keep_ids=True).collect()
    reference = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    places, texts = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r["length"] == len(r["ids"]) and r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes())
        places[r["sequence_id"]].append((r["offset"], r["length"]))
        texts[r["doc_id"]].append((r["piece"], r["start"], r["ids"]))
    for pieces in places.values():
        assert sum(n for _, n in pieces) == max(a + n for a, n in pieces) <= 1024
    for key, text, *_ in odd_rows:
        if key != 7:  # the repeated row gives two equal pieces
            ids = [i for _, _, part in sorted(texts[key]) for i in part]
            assert ids == reference.encode(text or "", add_special_tokens=False).ids + [2]
            assert all(len(part) == 1024 for _, _, part in sorted(texts[key])[1:])
    assert len(texts[7]) == 2
    assert packed(no_docs, folder).isEmpty()


def test_special_tokens_and_spaces_encode_like_the_tokenizer():
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    reference, encode = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")), load_encoder(folder)
    for text in ["a<|endoftext|>b", "a   b \n\n c\t", "it's 42.5% é", "\U0001f600‍"]:
        assert list(encode(text)) == reference.encode(text, add_special_tokens=False).ids


def test_the_last_stages_give_sequences_that_decode_to_the_redacted_texts(spark):
    from tokenizers import Tokenizer

    # Names and addresses are made up for this test.
    texts = [f"Letter {i}: write to someone{i}@example.org about it. " * (1 + i * 9) for i in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = corpus_pipeline.redact_personal_data(spark, docs, "").checkpoint()
    _, last = corpus_pipeline.STAGES[-1]
    sequences = defaultdict(dict)
    pieces = last(spark, clean, "").collect()
    for r in pieces:
        sequences[r["sequence_id"]].update(enumerate(r["ids"], r["offset"]))
    ids = defaultdict(list)
    for r in sorted(pieces, key=lambda r: (r["doc_id"], r["piece"])):
        ids[r["doc_id"]] += [sequences[r["sequence_id"]][r["offset"] + i] for i in range(r["length"])]
    decode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).decode
    assert {k: decode(v[:-1]) for k, v in ids.items()} == {r["doc_id"]: r["text"] for r in clean.collect()}
    assert all("@example.org" not in r["text"] for r in clean.collect())
