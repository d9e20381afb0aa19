"""The ingest stream over a folder with many small files."""

from pathlib import Path

from geotide.streaming import ingest


def test_small_files_share_batches_and_each_is_applied_once(spark, tmp_path):
    # Made-up export files of a header, one message and one broken line each.
    landing, out, checkpoint = (tmp_path / name for name in ("landing", "out", "checkpoint"))

    def arrive(numbers):
        for i in numbers:
            (landing / f"file_name=day-{i}").mkdir(parents=True)
            (landing / f"file_name=day-{i}/part.txt").write_text(f"id,timestamp\n{i},1420125655,,-73.9,40.7,hello,1,app,web\nbroken\n")
        ingest.start_message_ingest(spark, str(landing), str(out), str(checkpoint)).awaitTermination()

    arrive(range(20))
    arrive(range(20, 40))
    assert len(list(Path(out, "messages").glob("batch=*"))) == 2
    for table in (ingest.ingested_messages, ingest.ingested_quarantine):
        assert sorted(r.file_name for r in table(spark, str(out)).collect()) == sorted(f"day-{i}" for i in range(40))
