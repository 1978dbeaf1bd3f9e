"""Token groups against a plain walk along the bytes of whole texts."""

import hashlib
from collections import Counter

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tickwatch.llm import alignment
from tickwatch.llm.tokens import tokenizer_file

A, B = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
ODD = [
    None, "", " ", "  ", "\n", "a", "a ", " a", "a\n", "\na", "a  b", "a   b", "x\n\n\ny", "x \n y", "tab\t end\t\n\tz ", "don't we'll",
    "<|endoftext|> </s><s> <unk> <0x0A>", "日本語 ſ ẞ é́ 🎉🎉", "has ▁ piece", "▁", "null\0byte", "odd\x1cspace .\x1c\x1d x", "wide　  gap  \n end",
    "0123456789" * 30, "ab" * 5000, "- " * 3000, "of.\nThe end.\n", "a\r\nb\r\n\r\nc", "\x85x \x85 y",
]


def whole_texts(texts):
    """Encode each text in one go and cut it where tokens of both sides end."""
    a, b = Tokenizer.from_file(A), SentencePieceProcessor(model_file=B)
    a.encode_special_tokens = True
    alphabet = alignment.byte_level_alphabet()
    rows = []
    for text in texts:
        ids = a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")
        spelled = (
            [bytes(alphabet[c] for c in a.id_to_token(i)) for i in ids[0]],
            [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids[1]],
        )
        if not text or any(b"".join(s) != (" " + text).encode() for s in spelled):
            rows.append((0, 0, [], []))
            continue
        n_a, n_b = map(len, ids)
        ends = [dict(zip(np.cumsum([len(t) for t in s]).tolist(), i, strict=True)) for s, i in zip(spelled, ids, strict=True)]
        both, groups = sorted(ends[0].keys() & ends[1].keys()), []
        rest = [iter(e.items()) for e in ends]
        for end in both:
            sides = []
            for side in rest:
                ids = []
                for at, i in side:
                    ids.append(str(i))
                    if at == end:
                        break
                sides.append(",".join(ids))
            groups.append("|".join(sides))
        rows.append((n_a, n_b, groups, [(ends[0][e], ends[1][e]) for e in both]))
    return rows


def check(spark, folder, texts):
    docs = [(i, t, 0) for i, t in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id long, text string, pairs int").repartition(3).write.parquet(f"{folder}/documents.parquet")
    expected = whole_texts(texts)
    counts = Counter(p for row in expected for p in row[3])
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    found = {r.doc_id: r for r in alignment.aligned_documents(spark, str(folder)).collect()}
    for i, (n_a, n_b, groups, links) in enumerate(expected):
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if n_a else ""
        best = sum(counts[p] == highest[p[1]] for p in links)
        assert tuple(found[i]) == (i, n_a, n_b, len(groups), len(links), best, sum(counts[p] for p in links), digest), texts[i]


def test_odd_texts(spark, tmp_path):
    check(spark, tmp_path, ODD)


def test_documents(spark, tmp_path, sf001):
    check(spark, tmp_path, [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text").collect()])


def test_words_are_forgotten_and_learnt_again():
    with open(A, encoding="utf-8") as a, open(B, "rb") as b:
        aligner = alignment.Aligner(alignment.TwoTokenizers(a.read(), b.read()), remember=1000)
    first = aligner.groups[aligner.places(["hello", "there", "x" * 900])[0]]
    aligner.places(["other"])
    assert "hello" not in aligner.index
    assert aligner.groups[aligner.places(["hello"])[0]] == first


def test_pointers_end_at_the_last_token_of_a_group():
    a_end, b_end = np.array([2, 4, 6, 8, 9, 12]), np.array([1, 3, 5, 7, 8, 10, 11, 12])
    assert alignment.last_of_group(a_end, b_end).tolist() == [4, 4, 4, 4, 7, 7] + [4] * 5 + [7] * 3


def test_no_documents(spark, tmp_path):
    check(spark, tmp_path, [])
