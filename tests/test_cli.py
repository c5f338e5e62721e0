import json

from riskweave.cli import main
from riskweave.session import new_run_dir
from riskweave.sources.labelled_csv import write_labelled_csv
from riskweave.sources.tables import read_table, table_path


def test_train_command_on_parquet(spark, small_dir, capsys):
    run = new_run_dir(spark, "cli-train")
    code = main(
        ["train", "--history", table_path(small_dir, "txn_log"), "--model", f"{run}/model", "--sample", f"{run}/sample"],
        spark,
    )
    assert code == 0
    metrics = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert set(metrics) == {"n_class0", "n_class1", "n_train", "n_test", "f1", "accuracy"}


def test_train_command_on_csv(spark, small_dir, capsys):
    run = new_run_dir(spark, "cli-csv")
    write_labelled_csv(read_table(spark, small_dir, "txn_log"), f"{run}/csv")
    code = main(["train", "--history", f"{run}/csv", "--csv", "--model", f"{run}/model", "--sample", f"{run}/sample"], spark)
    assert code == 0
