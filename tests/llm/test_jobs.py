"""The corpus jobs' own columns, on a folder of small tables."""

import hashlib
import os
import zlib

import numpy as np
from texts import prose, table
from tokenizers import Tokenizer

from touchline.llm import jobs

ROWS = [(i, prose(i, 20 + 40 * i, lang), lang) for i, lang in enumerate(["en", "de"] * 8)] + [(50, None, "en"), (51, "12 !", None), (52, prose(3, 140, "de"), "de")]


def test_document_jobs(spark, tmp_path):
    table(spark, ROWS).write.parquet(f"{tmp_path}/documents.parquet")
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER))
    ids = {i: library.encode(t or "", add_special_tokens=False).ids for i, t, _ in ROWS}
    texts = {i: t or "" for i, t, _ in ROWS}

    languages = {r["doc_id"]: r for r in jobs.language_mixture(spark, str(tmp_path)).collect()}
    assert {i: r["held_out"] for i, r in languages.items()} == {i: zlib.crc32(str(i).encode()) % 5 == 0 for i in texts}
    assert languages[50]["lang_pred"] == languages[51]["lang_pred"] == "und"

    cut = {r["doc_id"]: r for r in jobs.cut_passages(spark, str(tmp_path)).collect()}
    kept = texts | {52: ""}  # a copy of document 3
    assert {i: r["kept_sha256"] for i, r in cut.items()} == {i: hashlib.sha256(t.encode()).hexdigest() for i, t in kept.items()}

    counted = {r["doc_id"]: (r["n_tokens"], r["over_limit"]) for r in jobs.document_tokens(spark, str(tmp_path)).collect()}
    assert counted == {i: (len(own), len(own) > 512) for i, own in ids.items()}
    assert {over for _, over in counted.values()} == {True, False}

    for r in jobs.packed_sequences(spark, str(tmp_path)).collect():
        piece = np.array([*ids[r["doc_id"]], 0], "<u4")[r["start"]:r["start"] + r["length"]]
        assert r["ids_crc32"] == zlib.crc32(piece.tobytes()) and r["doc_tokens"] == len(ids[r["doc_id"]]) + 1
