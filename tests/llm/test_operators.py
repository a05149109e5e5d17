"""Operators against brute force, exact round trips and held-out labels, on small made-up rows."""

import random
import tempfile
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barforge.llm import (decontaminate, licenses, packing, pages, records, secrets, simhash, topk,
                          toxicity, warc)
from barforge.llm.components import components
from barforge.llm.tokens import WordEncoder, tokenizer_spec

DOCS = "doc_id long, text string, row string, spans string"  # with names that clash inside


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in texts], DOCS)


def prose(seed, words=60):
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefghij", k=5)) for _ in range(words))


ODD = [None, "", " ", "\n\n", "a", "ä  ö\t\tü \n x", "x \n  \n y", "  lead and trail  ", "it's <|endoftext|> 12 345",
       "  　 wide", "same text", "same text", prose(1, 20_000)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_encoding_equals_plain(name):
    spec = tokenizer_spec(name)
    encoder = WordEncoder(spec, cache_words=50)
    rng = random.Random(3)
    texts = ODD + ["".join(rng.choices(" \n\t ab'sé.1́", k=40)) for _ in range(500)]
    for text in texts:
        plain = Tokenizer.from_str(spec).encode(text or "", add_special_tokens=False).ids if text in ODD else (
            encoder.tokenizer.encode(text, add_special_tokens=False).ids)
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == plain


def test_records_round_trip_and_seek(spark):
    spec, folder = tokenizer_spec("word_bpe_49k.json"), tempfile.mkdtemp(prefix="records-")
    texts = list(enumerate(ODD))
    records.write_records(docs(spark, texts), f"{folder}/r", spec, end_id=2, records_per_file=3)
    index = records.write_index(spark, f"{folder}/r", f"{folder}/i")
    encoder, start = WordEncoder(spec), 0
    ids = {i: [*np.frombuffer(encoder.encode(t), "<u4").tolist(), 2] for i, t in texts}
    for row in sorted(index.collect(), key=lambda r: r.doc_id):
        assert (row.start, row.n_tokens) == (start, len(ids[row.doc_id]))
        assert row.ids_crc32 == zlib.crc32(np.array(ids[row.doc_id], "<u4").tobytes())
        start += row.n_tokens
    some = records.read_selected(spark, f"{folder}/r", index.where("doc_id % 3 = 1"))
    assert {r.doc_id: r.ids for r in some.collect()} == {i: v for i, v in ids.items() if i % 3 == 1}


def test_damaged_record_is_refused():
    data = bytearray(records.frame(b"abcdefgh") + b"\n")
    assert records.payload_at(data, 0) == (b"abcdefgh", len(data))
    data[14] ^= 1
    with pytest.raises(ValueError):
        records.payload_at(data, 0)


def test_packing_places_each_token_once(spark):
    got = packing.pack(docs(spark, [*enumerate(ODD), *((100 + i, prose(i, 10 + 7 * i)) for i in range(80))]),
                       tokenizer_spec("byte_bpe_50k.json"), end_id=0, length=128, window=16).toPandas()
    for key, at in (("doc_id", "start"), ("sequence_id", "offset")):
        for _, part in got.groupby(key):
            part = part.sort_values(at)
            assert part[at].tolist() == [0, *part.length.cumsum().tolist()[:-1]]
    assert (got.groupby("doc_id").length.sum() == got.groupby("doc_id").doc_tokens.first()).all()
    totals = got.groupby("sequence_id").length.sum()
    assert totals.max() <= 128 and (totals < 128).sum() <= 8


def test_simhash_equals_all_pairs(spark):
    rng = random.Random(5)
    values = [rng.getrandbits(64) for _ in range(40)]
    for v in values[:3] * 60:  # crowded neighbourhoods, beyond the bucket bound
        values.append(v ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)))
    fps = np.array(sorted(set(values)), np.uint64)
    table = spark.createDataFrame([(int(x),) for x in fps.view(np.int64)], "fp long")
    want = simhash._roots(fps, 2)
    for bound, task_links in ((256, 200_000), (4, 200_000), (4, 20), (4, 0)):
        links = simhash.links(table, 2, bucket_rows=bound)
        linked = {r.node: r.root for r in components(links, task_links).collect()}
        groups = {}
        for fp, root in zip(fps.view(np.int64).tolist(), want.tolist()):
            groups.setdefault(root, set()).add(linked.get(fp, fp))
        assert all(len(g) == 1 for g in groups.values())
        assert len({next(iter(g)) for g in groups.values()}) == len(groups)


def test_near_duplicates_on_odd_rows(spark):
    got = {r.doc_id: r for r in simhash.near_duplicates(docs(spark, enumerate(ODD))).collect()}
    assert len(got) == len(ODD)
    assert got[1].component_id == got[3].component_id == 0 and got[0].fingerprint == "0" * 16
    assert got[11].component_id == 10


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(0, 0.2, (400, 8))
    x[100:200] = x[0]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    bad = [(900, None), (901, [None] * 8), (902, [float("nan")] * 8), (903, [float("inf")] * 8), (904, [])]
    table = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>")
    got = topk.top_k(table, table.where("vec_id % 50 = 0"), 5, block_rows=64, block_queries=3).collect()
    whole, want = np.floor(256 * x).astype(int), set()
    for q in range(0, 400, 50):
        best = sorted((-int(whole[q] @ whole[j]), j) for j in range(400) if j != q)[:5]
        want |= {(q, r + 1, j, -s) for r, (s, j) in enumerate(best)}
    assert {tuple(r) for r in got} == want


def test_top_k_of_large_components_is_exact(spark):
    x = [[1e12, 3.0], [1e12, 2.0], [-1e12, 1.0], [5e3, 1.0], [0.0, 0.0]]
    table = spark.createDataFrame(list(enumerate(x)), "vec_id long, embedding array<double>")
    whole = [[int(c * 4) for c in v] for v in x]
    got = topk.top_k(table, table.where("vec_id = 3"), 4, scale=4).orderBy("rank").collect()
    want = sorted((-sum(a * b for a, b in zip(whole[3], whole[j])), j) for j in (0, 1, 2, 4))
    assert [(-r.score, r.id) for r in got] == want


def test_packing_cuts_only_what_fits_nowhere():
    rng = random.Random(4)
    sizes = [rng.randrange(1, 1024) for _ in range(600)]
    count = -(-sum(sizes) // 1024)
    placed = packing.assign(sizes, [1024] * (count - 1) + [sum(sizes) - 1024 * (count - 1)], 1024)
    free = [1024] * (count - 1) + [sum(sizes) - 1024 * (count - 1)]
    for item, start, size, sequence in placed:
        if size < sizes[item] and start == 0:
            break
        free[sequence] -= size
    assert item is not None and sizes[item] > max(free)


def test_record_files_are_ordered_by_number(spark):
    folder = tempfile.mkdtemp(prefix="many-")
    table = docs(spark, ((i, "a b") for i in range(1100))).coalesce(1)
    records.write_records(table, f"{folder}/r", tokenizer_spec("word_bpe_49k.json"), 2, records_per_file=1)
    index = records.write_index(spark, f"{folder}/r", f"{folder}/i").collect()
    assert all(r.start == 3 * r.doc_id for r in index)


def test_simhash_links_one_bit_in_crowded_buckets(spark):
    values = [0, *(1 << b for b in range(20)), *(3 << b for b in range(30, 60, 3))]
    links = simhash.links(spark.createDataFrame([(v,) for v in values], "fp long"), 1, bucket_rows=4)
    roots = {r.node: r.root for r in components(links).collect()}
    assert set(roots) == {0, *(1 << b for b in range(20))} and len(set(roots.values())) == 1


def test_benchmark_is_searched_in_parts(spark):
    items = [prose(i, 20) for i in range(12)]
    table = docs(spark, [(i, f"x {t} y") for i, t in enumerate(items)] + [(99, prose(99))])
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontaminate.contaminated(table, bench, max_words=60).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i) for i in range(12)]
    assert [r.doc_id for r in decontaminate.without_leaks(table, bench, max_words=60).collect()] == [99]


def test_long_licences_and_keys(spark):
    body = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met: Redistributions of source code must retain the above copyright "
            "notice, this list of conditions and the following disclaimer. Redistributions in binary form must "
            "reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
            "documentation and/or other materials provided with the distribution. ")
    names = ("Neither the name of " + "a very long holder's name " * 9 + "nor the names of its contributors may be used to "
             "endorse or promote products derived from this software without specific prior written permission. ")
    texts = [body + names, body, body + names + body, body + body + names]
    got = {r.doc_id: sorted(r.licenses) for r in licenses.detect(docs(spark, enumerate(texts))).collect()}
    both = ["BSD-2-Clause", "BSD-3-Clause"]
    assert got == {0: ["BSD-3-Clause"], 1: ["BSD-2-Clause"], 2: both, 3: both}
    # A key made up for the test: without an end line, and one with many hyphens before its body.
    lines = "\n".join("".join(random.Random(i).choices("ABCDefgh0123+/", k=64)) for i in range(900))
    keys = ["-----BEGIN PRIVATE KEY-----\n" + lines, "-----BEGIN PRIVATE KEY-----\nX: " + "a-b " * 60 + "\n\n" + lines
            + "\n-----END PRIVATE KEY-----"]
    table = docs(spark, enumerate(keys))
    masked = [r.text for r in secrets.without_live(table, F.col("row"), F.col("row")).orderBy("doc_id").collect()]
    assert all(len(m) < 80 and "<SECRET>" in m for m in masked)


def test_secrets_found_judged_and_masked(spark):
    # Credentials made up for the test.
    shared, own = "password=examplevalue123", 'api_key: "Zq81kfTTw0Ls"'
    texts = [(1, f"é {shared} x"), (2, shared), (3, shared), (4, f"ü {own} AKIA{'Q7' * 8} token=short"), (5, None)]
    table = spark.createDataFrame([(i, t, f"s{i}", "y") for i, t in texts], DOCS)
    found = secrets.scan(table, F.col("row"), F.col("row"))
    got = {r.doc_id: r for r in secrets.digest(found).collect()}
    assert got[1].spans == "assign:2:26" and got[1].n_live == 0 and got[1].widest == 3
    assert (got[4].n_assign, got[4].n_access, got[4].n_live, got[5].spans) == (1, 1, 2, "")
    masked = {r.doc_id: r.m for r in table.join(found.select("doc_id", "live"), "doc_id").select(
        "doc_id", secrets.mask(F.col("text"), F.col("live")).alias("m")).collect()}
    assert masked == {1: texts[0][1], 2: shared, 3: shared, 5: None,
                      4: 'ü api_key: "<SECRET>" <SECRET> token=short'}


def test_private_keys_are_told_apart_and_masked_whole(spark):
    # Keys made up for the test.
    def key(seed, end="\n-----END RSA PRIVATE KEY-----"):
        r = random.Random(seed)
        body = "\n".join("".join(r.choices("ABCDefgh0123+/", k=64)) for _ in range(25)) + "\nQk9=="
        return "-----BEGIN RSA PRIVATE KEY-----\n", body, end

    shared, own, cut = key(1), key(2), key(3, "\n\nSome prose, and more.")
    headed = (own[0], "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0A1B\n\n" + key(4)[1], own[2])
    texts = [shared, shared, shared, own, cut, headed, ("secret=" + own[0], key(5)[1], own[2])]
    table = spark.createDataFrame([(i, "x " + "".join(t), f"s{i}", "y") for i, t in enumerate(texts)], DOCS)
    found = secrets.scan(table, F.col("row"), F.col("row"))
    masked = {r.doc_id: r.m for r in table.join(found.select("doc_id", "live"), "doc_id").select(
        "doc_id", secrets.mask(F.col("text"), F.col("live")).alias("m")).collect()}
    assert all(masked[i] == "x " + "".join(shared) for i in range(3))
    assert [masked[i] for i in (3, 4, 5)] == ["x " + t[0] + "<SECRET>" + t[2] for t in (own, cut, headed)]
    assert texts[6][1][:20] not in masked[6] and "Qk9" not in masked[6]


def test_licenses_need_their_sentences_in_order(spark):
    grant = ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted "
             "provided that the following conditions are met:\n")
    source = ("Redistributions of source code must retain the above copyright notice, this\n"
              "list of conditions and the following disclaimer.\n")
    binary = ("Redistributions in binary form must reproduce the above copyright notice,\nthis list of conditions "
              "and the following disclaimer in the documentation\nand/or other materials provided with the distribution.")
    texts = ["x\nLicensed under the Apache License, Version 2.0.", grant + source + binary,
             binary + "\n" + source + grant, "no licence here", None, ""]
    got = {r.doc_id: r.licenses for r in licenses.detect(docs(spark, enumerate(texts))).collect()}
    assert got == {0: ["Apache-2.0"], 1: ["BSD-2-Clause"], 2: [], 3: [], 4: [], 5: []}


def test_licenses_of_short_notices_and_wrapped_texts(spark):
    cases = {
        "This file is licensed under the MIT License.": ["MIT"],
        "Dual-licensed under either of Apache License,\nVersion 2.0 or MIT license": ["Apache-2.0", "MIT"],
        "Released under GPLv3": ["GPL-3.0"],
        "// SPDX-License-Identifier: LGPL-2.1-or-later": ["LGPL-2.1-or-later"],
        "under the terms of the GNU Affero General Public License, version 3": ["AGPL-3.0"],
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.": ["MPL-2.0"],
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all "
        "copies.": ["ISC"],
        "This is free and unencumbered software released into the public domain.": ["Unlicense"],
        "To the public domain: CC0 1.0 Universal": ["CC0-1.0"],
        "Creative Commons Attribution-ShareAlike 4.0 International": ["CC-BY-SA-4.0"],
        # One word a line, more lines than any fixed run of clauses.
        "\n".join("This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
                  "Lesser General Public License as published by the Free Software Foundation; either version 3 of "
                  "the License, or (at your option) any later version.".split()): ["LGPL-3.0-or-later"],
        "She studied at MIT and used an Apache 2 helicopter.": [],
    }
    got = {r.doc_id: r.licenses for r in licenses.detect(docs(spark, enumerate(cases))).collect()}
    assert [sorted(got[i]) for i in range(len(cases))] == list(cases.values())


def test_pages_keep_articles_and_drop_templates(spark):
    plain = "<body><div>Site name</div><p>{}</p><p>All rights reserved</p></body>"
    html = ['<nav>a</nav><article><h1>T &amp; x</h1><p>One\n two<br>three<div class="ad">no</div></article><footer>f',
            plain.format("First story"), plain.format("Another tale of two"), plain.format("Another tale of two"),
            None, "", "<p>a < b"]
    rows = [(i, f"http://h.example/{'a' if i == 0 else 'b'}/{i}", h) for i, h in enumerate(html)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    got = {r.page_id: r.text for r in pages.extract(table).collect()}
    assert got == {0: "T & x One two three", 1: "First story", 2: "Another tale of two",
                   3: "Site name Another tale of two All rights reserved", 4: "", 5: "", 6: "a < b"}


def test_pages_keep_stories_beside_articles_and_drop_large_templates(spark):
    site = "".join(f"<div>Site line {w}</div>" for w in prose(4, 40).split())
    page = "<body>" + site + "<div>{}</div>{}</body>"
    teaser = "<article>Read more</article>"
    html = [page.format("Storm closes harbour", teaser), page.format("Mayor opens bridge", teaser),
            page.format("A new bakery", ""), "<p>Long tale</p><p>Views: 12</p>", "<p>Long tale</p><p>Views: 97</p>"]
    rows = [(i, f"http://{'h' if i < 3 else 'g'}.example/{i}", h) for i, h in enumerate(html)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    got = {r.page_id: r.text for r in pages.extract(table).collect()}
    assert got == {0: "Storm closes harbour Read more", 1: "Mayor opens bridge Read more", 2: "A new bakery",
                   3: "Long tale Views: 12", 4: "Long tale Views: 97"}


def test_decontamination_finds_edited_copies(spark):
    item = prose(9, 40).split()
    edited = [w if i % 9 else "zz" for i, w in enumerate(item)]
    texts = [prose(1, 500) + " " + " ".join(item), " ".join(edited) + " " + prose(2, 30), prose(3, 300), None, ""]
    bench = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.score for r in
           decontaminate.contaminated(docs(spark, enumerate(texts)), bench).collect()}
    assert set(got) == {(0, 7), (1, 7)} and got[0, 7] == 1.0


@pytest.mark.parametrize("step", [5, 7])
def test_decontamination_finds_copies_with_short_runs_left(spark, step):
    item = prose(9, 40).split()
    edited = " ".join("zz" if i % step == step - 1 else w for i, w in enumerate(item))
    texts = [prose(1, 300) + " " + edited + " " + prose(2, 300), " ".join(item), " ".join(item[:6]) + " " + edited]
    bench = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    got = {r.doc_id: r.score for r in decontaminate.contaminated(docs(spark, enumerate(texts)), bench).collect()}
    changed = 40 // step
    # A changed last word is left out of the alignment.
    want = (2 * (40 - changed) - changed + (40 % step == 0)) / 80
    assert set(got) == {0, 1, 2} and got[1] == 1.0 and got[0] == got[2] == want


def test_decontamination_finds_excerpts_of_long_items(spark):
    item = prose(9, 250).split()
    texts = [prose(1, 50) + " " + " ".join(item[60:160]), " ".join(item[200:225]), " ".join(item[200:224])]
    bench = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    got = {r.doc_id: r.score for r in decontaminate.contaminated(docs(spark, enumerate(texts)), bench).collect()}
    assert got == {0: 0.4, 1: 0.1}


def test_toxicity_ranks_held_out_documents(spark):
    # Insults made up for the test.
    rng = random.Random(2)
    texts = [(i, prose(i) + ". " + ("you blargh" + rng.choice(["er", "ing", "s"]) + " now. " if i % 4 == 0 else "")
              + prose(1000 + i)) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    table = docs(spark, [*texts, (1000, None), (1001, "")])
    model = toxicity.train(table, labels)
    got = {r.doc_id: r for r in toxicity.score(table, model).collect()}
    assert all((got[i].score >= 0.3) == (i % 4 == 0) for i in range(300, 400))
    hit = got[300].offending[0]
    assert "blargh" in texts[300][1][hit.start:hit.end] and len(got[300].offending) == 1
    assert got[1000].score == got[1001].score < 0.3


def test_warc_derivatives_refer_to_their_response(spark):
    body = "<html><p>Grüße</p></html>".encode()
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nX-Own: v\r\n\r\n" + body
    head = ("WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:a>\r\nWARC-Target-URI: http://h.example/\r\n"
            f"WARC-Payload-Digest: {warc.digest(body)}\r\nContent-Length: {len(http)}\r\n\r\n").encode()
    table = spark.createDataFrame([(head + http,), (head + http[:-3],), (None,)], "record binary")
    out = warc.derive(table)
    got = {r.type: r for r in out.collect()}
    assert got["conversion"].refers_to == got["metadata"].refers_to == "<urn:a>"
    assert got["conversion"].record.endswith("\r\n\r\nGrüße")
    assert '"digest-holds": true' in got["metadata"].record and '"x-own": "v"' in got["metadata"].record
    folder = tempfile.mkdtemp(prefix="warc-") + "/w"
    warc.write_warc(out, folder)
    back = {bytes(r.record).rstrip() for r in warc.read_warc(spark, folder).collect()}
    assert back == {got[k].record.encode() for k in ("conversion", "metadata")}


def test_warc_keeps_repeated_headers_and_reads_version_1_1(spark):
    http = b"HTTP/1.1 200 OK\r\nSet-Cookie: a=1\r\nSet-Cookie: b=2\r\nContent-Type: text/plain\r\n\r\nhello"
    raw = b"".join((f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:{i}>\r\nContent-Length: {len(http)}"
                    "\r\n\r\n").encode() + http + b"\r\n\r\n" for i in range(5))
    folder = tempfile.mkdtemp(prefix="warc11-")
    with open(f"{folder}/x.warc", "wb") as out:
        out.write(raw)
    got = warc.derive(warc.read_warc(spark, folder)).collect()
    assert sorted((r.type, r.refers_to) for r in got) == sorted(
        (kind, f"<urn:{i}>") for kind in ("metadata", "conversion") for i in range(5))
    assert all('"set-cookie": ["a=1", "b=2"]' in r.record for r in got if r.type == "metadata")


def test_empty_tables(spark):
    none, spec = docs(spark, []), tokenizer_spec("byte_bpe_50k.json")
    assert packing.pack(none, spec, 0).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert secrets.scan(none, F.col("row"), F.col("row")).count() == 0
    assert licenses.detect(none).count() == 0
    bench = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.contaminated(none, bench).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert topk.top_k(vectors, vectors).count() == 0
    assert toxicity.score(none, toxicity.train(none, spark.createDataFrame([], "doc_id long, toxic int"))).count() == 0
