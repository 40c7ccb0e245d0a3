from keytide.llm import cli
from keytide.llm.token_files import read_token_files


def test_token_export_writes_token_files_and_report(
    spark, small_dir, sample_texts, tmp_path
):
    cli.main(["token_export", "--input", small_dir, "--output", str(tmp_path)])
    assert spark.read.parquet(f"{tmp_path}/token_export/commit-*").count() == len(
        sample_texts
    )
    assert read_token_files(spark, f"{tmp_path}/tokens").count() == len(sample_texts)


def test_chat_transcripts_includes_every_turn(spark, small_dir, tmp_path):
    cli.main(["chat_transcripts", "--input", small_dir, "--output", str(tmp_path)])
    transcripts = spark.read.parquet(f"{tmp_path}/chat_transcripts/commit-*").collect()
    turns = spark.read.parquet(f"{small_dir}/conversations.parquet")
    assert (
        sum(row.formatted.count("<|im_start|>") for row in transcripts) == turns.count()
    )
    assert (
        sum(len(row.loss_mask) for row in transcripts)
        == turns.filter("role = 'assistant'").count()
    )
