from cairn.plans import corpus


def test_canopies_do_not_depend_on_the_group_size(spark, tmp_path):
    words = [f"{a}{b}" for a in "bcdfgh" for b in ("alo", "emi", "uno")]
    rows = [(f"book_{i}.txt", " ".join([words[i % 18]] * 3 + [words[i * i % 17]] * 2 + ["common"])) for i in range(40)]
    rows += [("book_40.txt", "common common"), ("book_41.txt", "")]
    spark.createDataFrame(rows, "name string, text string").write.parquet(str(tmp_path / "book_files.parquet"))
    # "common" must be in every book that has terms for its weight to be 0; the empty book counts too.
    found = [{r.name: (r.canopy, r.distance and round(r.distance, 9)) for r in corpus.canopy_seeds(spark, str(tmp_path), group=n).collect()}
             for n in (500, 7)]
    assert found[0] == found[1] and set(found[0]) == {name for name, _ in rows}
    assert found[0]["book_41.txt"] == (None, None)
    assert all(canopy is not None and distance < 0.9 for name, (canopy, distance) in found[0].items() if name != "book_41.txt")
