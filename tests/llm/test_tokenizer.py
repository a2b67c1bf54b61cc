import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import sentencepiece_model_pb2

from ledgerflow.llm import tokenizer
from tests.llm.support import documents, edge_case_rows, random_text


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], tokenizer.DEFAULT_MODEL)
    )


@pytest.fixture(scope="module")
def model():
    return tokenizer.PieceModel.load()


@pytest.fixture(scope="module")
def encoder(model):
    return tokenizer.Encoder(model)


@pytest.fixture(scope="module")
def decoder(model):
    return tokenizer.Decoder(model)


@settings(max_examples=500, deadline=None, database=None)
@given(
    text=st.text()
    | st.text("etaoin ▁-=*\r\n", max_size=80)
    | st.text(" a", max_size=80)
)
def test_encode_matches_sentencepiece(library, encoder, text):
    texts = [text, "", text[::-1]]
    assert encoder.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_encode_matches_sentencepiece_when_backtracking(library, model, encoder):
    rng, pieces = random.Random(0), list(model.ids)
    texts = ["".join(rng.choices(pieces, k=6)).replace(" ", "") for _ in range(3000)]
    texts += [character * length for character in " a=.0" for length in range(1, 70)]
    assert encoder.encode(pa.array(texts)).to_pylist() == library.encode(texts)


@settings(max_examples=500, deadline=None, database=None)
@given(
    ids=st.lists(
        st.integers(0, 31999)
        | st.integers(0, 270)
        | st.sampled_from([1, 35, 229, 153, 132, 28705])
    )
)
def test_decode_matches_sentencepiece(library, decoder, ids):
    assert decoder.decode(np.array(ids, np.int32)) == library.decode(ids)


def test_round_trip_matches_sentencepiece_for_every_row(spark, library, model):
    rows = edge_case_rows() + [
        (doc_id, random_text(random.Random(doc_id), 30)) for doc_id in range(20)
    ]
    actual = tokenizer.decode(
        tokenizer.encode(documents(spark, rows), model), model
    ).collect()
    expected = [
        (doc_id, tuple(ids := library.encode(text or "")), library.decode(ids))
        for doc_id, text in rows
    ]
    assert Counter(
        (row.doc_id, tuple(row.token_ids), row.text) for row in actual
    ) == Counter(expected)


def test_decode_handles_null_and_unknown_ids(spark, library, model):
    rows = [(1, None), (2, [None, *library.encode("cat")]), (3, [32000]), (4, [-1])]
    decoded_df = tokenizer.decode(
        spark.createDataFrame(rows, "doc_id int, token_ids array<int>"), model
    )
    assert dict(decoded_df.select("doc_id", "text").collect()) == {
        1: "",
        2: "cat",
        3: None,
        4: None,
    }


def test_empty_input_returns_no_rows(spark, model):
    assert (
        tokenizer.decode(tokenizer.encode(documents(spark, []), model), model).count()
        == 0
    )


def test_load_rejects_unsupported_model_type(library, tmp_path):
    proto = sentencepiece_model_pb2.ModelProto.FromString(
        library.serialized_model_proto()
    )
    proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
    (tmp_path / "other.model").write_bytes(proto.SerializeToString())
    with pytest.raises(ValueError, match="merge type"):
        tokenizer.PieceModel.load(str(tmp_path / "other.model"))
