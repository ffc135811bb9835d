import hashlib
import json
import random
import struct
from itertools import pairwise

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm import jobs
from tablewright.llm.bpe.columns import decode, encode, resolve_tokenizer_path
from tablewright.llm.bpe.prefix_encoder import PrefixEncoder
from tablewright.llm.bpe.tokenizer import Tokenizer
from tablewright.storage import create_local_table
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_colliding_columns_preserved,
    read_sample_rows,
    with_colliding_columns,
)

EDGE_CASE_FRAGMENTS = [
    "<|endoftext|>",
    "<|STARTOFTEXT|>",
    " ",
    "  ",
    "\n",
    "'s",
    "'LL",
    "</w>",
    "\u0301",
    "aaa",
]
EDGE_CASE_FRAGMENTS += ["Straße", "ÉTÉ", "µª", "?!", "_"]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request):
    path = resolve_tokenizer_path(request.param)
    return Tokenizer(path.read_text(encoding="utf-8")), tokenizers.Tokenizer.from_file(
        str(path)
    )


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(str(resolve_tokenizer_path(jobs.TOKENIZER)))


def reference_bpe_tokenize(word: str, merges: list[tuple[str, str]]) -> list[str]:
    tokens = list(word)
    while candidates := [
        (merges.index(p), i) for i, p in enumerate(pairwise(tokens)) if p in merges
    ]:
        _, index = min(candidates)
        tokens[index : index + 2] = [tokens[index] + tokens[index + 1]]
    return tokens


@pytest.mark.parametrize("seed", range(30))
def test_prefix_encoder_matches_reference_bpe(seed):
    rng = random.Random(seed)
    tokens = ["a", "b", "c"]
    merges = []
    while len(merges) < 25:
        pair = tuple(rng.sample([rng.choice(tokens), rng.choice(tokens[:6])], 2))
        if "".join(pair) not in tokens:
            merges.append(pair)
            tokens.append("".join(pair))
    encoder = PrefixEncoder(
        {token: token_id for token_id, token in enumerate(tokens)}, merges
    )
    words = ["".join(rng.choices(tokens, k=rng.randint(0, 6))) for _ in range(200)]
    expected = [reference_bpe_tokenize(word, merges) for word in words]
    ids, counts = encoder.encode(words)
    assert [tokens[n] for n in ids] == [token for word in expected for token in word]
    assert counts.tolist() == list(map(len, expected))


@settings(max_examples=1000, deadline=None, derandomize=True)
@given(
    parts=st.lists(
        st.one_of(st.text(max_size=12), st.sampled_from(EDGE_CASE_FRAGMENTS)),
        max_size=10,
    )
)
def test_encode_and_decode_match_tokenizers_library(both, parts):
    tokenizer, reference = both
    expected = reference.encode("".join(parts), add_special_tokens=False).ids
    ids, counts = tokenizer.encode(pa.array(["".join(parts)]))
    assert ids.tolist() == expected
    decoded = tokenizer.decode(ids, counts)
    assert decoded.to_pylist() == [
        reference.decode(expected, skip_special_tokens=False)
    ]


def test_round_trip_job_hashes_token_ids_and_decoded_text(spark, sample_dir, library):
    expected = []
    for row in read_sample_rows(sample_dir, "documents"):
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            library.decode(ids, False).encode(),
        )
        digests = (hashlib.sha256(payload).hexdigest() for payload in payloads)
        expected.append((row["doc_id"], len(ids), *digests))
    assert sorted(
        map(tuple, jobs.bpe_round_trip(spark, sample_dir).collect())
    ) == sorted(expected)


def test_byte_level_tokenizer_round_trips_edge_cases(odd_docs):
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    rows = decode(
        encode(with_colliding_columns(odd_docs, "token_ids", "decoded"), path), path
    ).collect()
    assert len(rows) == len(EDGE_CASE_DOCUMENTS)
    assert all(row.decoded == (row.text or "") for row in rows)
    assert all(row.n_tokens == len(row.token_ids) for row in rows)
    assert_colliding_columns_preserved(rows)


def test_edge_case_token_ids_match_tokenizers_library(odd_docs, library):
    for row in encode(odd_docs, resolve_tokenizer_path(jobs.TOKENIZER)).collect():
        assert (
            row.token_ids
            == library.encode(row.text or "", add_special_tokens=False).ids
        )


def test_decoding_skips_null_and_unknown_ids(spark, library):
    token_ids_df = create_local_table(
        spark, [([320, None, -1, 10**6, 49407],), (None,)], "token_ids array<int>"
    )
    decoded = decode(token_ids_df, resolve_tokenizer_path(jobs.TOKENIZER)).collect()
    assert [row.decoded for row in decoded] == [library.decode([320, 49407], False), ""]


def test_tokenize_handles_empty_input(no_docs):
    assert (
        jobs.tokenize(no_docs, resolve_tokenizer_path(jobs.TOKENIZER)).collect() == []
    )


def test_rejects_unsupported_tokenizer_config(no_docs, tmp_path):
    config = {
        "model": {"type": "BPE", "dropout": 0.1},
        "added_tokens": [],
        "decoder": None,
    }
    (tmp_path / "random.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="dropout"):
        encode(no_docs, tmp_path / "random.json")
