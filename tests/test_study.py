"""Tests for concurrency and input reuse across the stages of a marketing-mix study."""

from threading import Barrier

from tallyloom.plans.marketing import study


def test_stages_run_concurrently_on_shared_materialized_input(
    spark, config, monkeypatch
):
    start_barrier = Barrier(3, timeout=60)
    stage_inputs = []

    def stub_stage(*args):
        start_barrier.wait()
        stage_inputs.append(args[-1])

    for name in (
        "mix_data_analysis",
        "mix_feature_engineering",
        "_model_and_attribute",
    ):
        monkeypatch.setattr(study, name, stub_stage)
    study.mix_study_end_to_end(spark, config)
    assert stage_inputs[0] is stage_inputs[1] is stage_inputs[2]
    assert not any(config.data_dir in path for path in stage_inputs[0].inputFiles())
