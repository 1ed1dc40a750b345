"""Tests for model training: numerical correctness, held-out accuracy and restarts."""

import csv
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark import TaskContext

from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    make_observation,
    sql_rows,
    write_table,
)
from windrow.models import regression, step_model, sweep
from windrow.models.network import Network, PretrainingConfig, pretrain
from windrow.operators.rollout import AffineStep
from windrow.plans import datasets, network, scoring, training
from windrow.settings import PHASES
from windrow.sources.catalog import read_table
from windrow.sources.tables import read_snapshot
from windrow.sources.text_files import TextFolder
from windrow.workspace import materialize

SHORT_PHASES = [replace(phase, max_epochs=4) for phase in PHASES]
PERSISTENCE_WEIGHTS = np.zeros((step_model.STATE_SIZE, step_model.INPUT_SIZE))


def reference_val_loss(data_dir: str, weights: np.ndarray, steps: int) -> float:
    """Compute the mean loss of a step-by-step rollout over every complete validation window."""
    query = """SELECT latitude, longitude, split_pos, hour(valid_time), t2m, u10, v10, msl
               FROM readings JOIN times USING (valid_time)
               WHERE split = 'val' AND t2m + u10 + v10 + msl IS NOT NULL"""
    readings = {
        row[:3]: (row[3], np.array(row[4:])) for row in sql_rows(data_dir, query)
    }
    losses = []
    for *point, start in readings:
        window = [
            readings.get((*point, start + offset))
            for offset in (0, *range(24, 25 + steps))
        ]
        if None in window:
            continue
        (_, previous), (init_hour, current), *targets = window
        losses.append(0.0)
        for elapsed, (_, target) in enumerate(targets):
            angle = (init_hour + elapsed) * np.pi / 12
            states = (
                np.array([previous, current]) - step_model.STATE_CENTRE
            ) / step_model.STATE_SCALE
            delta = weights @ [*states.ravel(), 1, np.sin(angle), np.cos(angle)]
            previous = current
            current = current + delta * step_model.STATE_SCALE
            t2m, u10, v10, msl = (current - target) ** 2
            losses[-1] += u10 + v10 + 0.1 * (t2m + msl / 500**2)
    return np.mean(losses)


def numeric_gradient(func, x: np.ndarray) -> np.ndarray:
    perturbations = 1e-6 * np.eye(x.size).reshape(-1, *x.shape)
    return np.reshape(
        [(func(x + dx) - func(x - dx)) / 2e-6 for dx in perturbations], x.shape
    )


@pytest.fixture(scope="module")
def data(spark, odd_dir) -> step_model.TrainingData:
    blocks_df = step_model.build_training_blocks(
        *datasets.read_observations_with_axis(spark, odd_dir), 24, 12
    )
    return step_model.compute_training_moments(blocks_df, 24, [1, 6, 12])


@pytest.mark.parametrize("steps", [1, 6, 12])
def test_moments_give_exact_loss_and_gradient(odd_dir, data, steps):
    weights = np.random.default_rng(0).normal(0, 0.05, PERSISTENCE_WEIGHTS.shape)
    (objective,) = data.objectives("val", steps)
    assert objective.metrics(weights)["loss"] == pytest.approx(
        reference_val_loss(odd_dir, weights, steps)
    )
    expected = numeric_gradient(lambda w: objective.metrics(w)["loss"], weights)
    assert objective.gradient(weights) == pytest.approx(expected, rel=1e-5, abs=1e-5)


def test_best_runs_are_no_worse_than_persistence_under_distribution_shift(
    spark, tmp_path, out_dir
):
    # The wind reverses every hour in the train split and is nearly constant afterwards.
    rows = [
        make_observation(
            n,
            n,
            t2m=280.0,
            u10=(-1.0) ** n * 5 if n < 178 else 5 + n / 1e3,
            v10=1.0,
            msl=1e5,
        )
        for n in range(300)
    ]
    data_dir = write_table(tmp_path, "observations", rows)
    best_runs = (
        training.train_phased_sweep(spark, data_dir, out_dir)
        .filter("is_winner")
        .collect()
    )
    for best_run, phase in zip(best_runs, PHASES, strict=True):
        assert (
            best_run.best_val_loss
            <= reference_val_loss(data_dir, PERSISTENCE_WEIGHTS, phase.steps) + 1e-9
        )
    for run in read_snapshot(spark, f"{out_dir}/runs").collect():
        assert run.is_fallback and "model-persistence-" in run.checkpoint_path


def test_diverging_run_logs_actual_loss_instead_of_fallback_loss(
    spark, odd_dir, data, out_dir, monkeypatch
):
    original_save = sweep.save_checkpoint
    saved_weights = []

    def capture_weights(folder: TextFolder, name: str, **content) -> None:
        saved_weights.extend(
            [content["optimiser"]["weights"]] if "optimiser" in content else []
        )
        original_save(folder, name, **content)

    monkeypatch.setattr(sweep, "save_checkpoint", capture_weights)
    high_lr_phase = replace(SHORT_PHASES[0], learning_rates=(50.0,))
    (run,) = sweep.run_sweep(data, [high_lr_phase], TextFolder(spark, out_dir))
    logs = sorted(Path(out_dir).rglob("metricas.csv"))
    logged_losses = [
        float(next(csv.DictReader(log.read_text().splitlines()))["val/loss"])
        for log in logs
    ]
    assert logged_losses == pytest.approx(
        [reference_val_loss(odd_dir, weights, 1) for weights in saved_weights]
    )
    assert run.is_fallback and min(logged_losses) > 2 * run.best_val_loss


def test_phase_without_windows_is_reported_as_skipped(spark, data, out_dir):
    assert not sweep.run_sweep(
        data, [replace(PHASES[0], steps=99)], TextFolder(spark, out_dir)
    )
    report = Path(out_dir, "training/skipped_phases.csv").read_text()
    assert report == "phase,steps,reason\nfase1,99,no_complete_train_window\n"


def test_interrupted_sweep_resumes_to_same_result(spark, data, tmp_path, monkeypatch):
    expected = sweep.run_sweep(
        data, SHORT_PHASES, TextFolder(spark, str(tmp_path / "straight"))
    )
    folder = TextFolder(spark, str(tmp_path / "stopped"))
    original_write = TextFolder.write
    written_files = []

    def write_or_crash(self, name: str, text: str) -> None:
        written_files.append(name)
        if written_files.count("training/fase2/lr_1e-5/epoch_02/metricas.csv") == 1:
            raise SimulatedCrash(name)
        original_write(self, name, text)

    monkeypatch.setattr(TextFolder, "write", write_or_crash)
    with pytest.raises(SimulatedCrash):
        sweep.run_sweep(data, SHORT_PHASES, folder)
    resume_index = len(written_files)
    assert sweep.run_sweep(data, SHORT_PHASES, folder) == expected
    assert written_files[resume_index] == written_files[resume_index - 1]


def test_distributed_sweep_matches_sequential_sweep(
    spark, odd_dir, tmp_path, monkeypatch
):
    original_run_sweep = sweep.run_sweep
    original_train_epoch = sweep.Run._train_epoch
    expected = []

    def train_epoch_in_task_only(*args) -> None:
        if TaskContext.get() is None:
            raise AssertionError("an epoch ran outside a task")
        original_train_epoch(*args)

    def run_and_compare_sweeps(data, phases, *args):
        expected.extend(
            original_run_sweep(
                data, phases, TextFolder(spark, str(tmp_path / "sequence"))
            )
        )
        monkeypatch.setattr(sweep.Run, "_train_epoch", train_epoch_in_task_only)
        assert original_run_sweep(data, phases, *args) == expected
        return expected

    monkeypatch.setattr(sweep, "run_sweep", run_and_compare_sweeps)
    training.train_phased_sweep(spark, odd_dir, str(tmp_path / "tasks"), SHORT_PHASES)
    assert expected
    for run in expected:
        sequential_path, distributed_path = (
            tmp_path / name / run.checkpoint_path for name in ("sequence", "tasks")
        )
        assert sequential_path.read_text() == distributed_path.read_text()


def test_sweep_warm_starts_from_checkpoint(spark, tiny_dir, out_dir):
    phases = [replace(SHORT_PHASES[0], learning_rates=(1e-4,))]
    initial_run = training.train_phased_sweep(spark, tiny_dir, out_dir, phases).first()
    (best_checkpoint,) = Path(out_dir).rglob("model-*.ckpt")
    warm_start_df = training.train_phased_sweep(
        spark, tiny_dir, None, phases, start_from=str(best_checkpoint)
    )
    assert warm_start_df.first().best_val_loss < initial_run.best_val_loss


def test_affine_fit_recovers_exact_coefficients(spark, tmp_path):
    wind = list(np.random.default_rng(0).normal(size=25))
    while len(wind) < 200:
        wind.append(0.6 * wind[-1] + 0.3 * wind[-25] + 0.5)
    rows = [
        make_observation(n, n, u10=value, v10=0.1, t2m=float(n))
        for n, value in enumerate(wind)
    ]
    fitted_df = training.fit_affine_step_model(
        spark, write_table(tmp_path, "observations", rows)
    )
    steps = regression.as_affine_steps(fitted_df)
    assert vars(steps.pop("u10")) == pytest.approx(vars(AffineStep(0.6, 0.3, 0.5)))
    assert set(steps.values()) == {AffineStep(1.0, 0.0)}


def test_point_models_match_closed_form_ridge_solution(spark, tmp_path):
    wind = np.random.default_rng(0).normal(size=200).cumsum()
    rows = [make_observation(n, n, u10=value) for n, value in enumerate(wind)]
    models_df = training.fit_point_step_models(
        spark, write_table(tmp_path, "observations", rows)
    )
    num_samples = len(range(24 + 3, 118))
    features = np.column_stack(
        [wind[24 : 24 + num_samples], wind[:num_samples], np.ones(num_samples)]
    )
    weights = np.linalg.solve(
        features.T @ features + np.diag([1, 1, 0]),
        features.T @ wind[27 : 27 + num_samples],
    )
    fitted_df = models_df.filter("step = 3").select(
        "train_samples", *regression.WEIGHT_COLUMNS
    )
    assert_same_rows(fitted_df, [(num_samples, *weights)])


@pytest.mark.parametrize("name", ["odd_dir", "tiny_dir"])
def test_learned_wind_beats_persistence(spark, request, out_dir, name):
    data_dir = request.getfixturevalue(name)
    query = """SELECT init_time, step, a.latitude, a.longitude, [a.u10, a.v10], [b.u10, b.v10]
               FROM start_steps w JOIN winds a ON a.valid_time = init_time
               JOIN times t ON t.t_pos = init_pos + step
               LEFT JOIN winds b ON (b.valid_time, b.latitude, b.longitude)
                                  = (t.valid_time, a.latitude, a.longitude)
               WHERE w.split = 'test'"""
    cases = sorted(sql_rows(data_dir, query))
    rows = sorted(training.learned_wind_forecast(spark, data_dir, out_dir).collect())
    assert [row[:4] for row in rows] == [case[:4] for case in cases]
    predicted = np.array([row[4:] for row in rows])
    persistence, observed = (
        np.array([case[index] for case in cases], float) for index in (4, 5)
    )
    assert np.isfinite(predicted).all()
    assert np.nanmean((predicted - observed) ** 2) < 0.9**2 * np.nanmean(
        (persistence - observed) ** 2
    )
    assert read_snapshot(spark, f"{out_dir}/skill").filter("skill > 0").count() == 12


def test_learned_wind_does_not_leak_future_data(spark, tmp_path):
    wind = np.random.default_rng(0).normal(size=300).cumsum()

    def run_forecast(name: str, future_shift: float) -> list:
        rows = [
            make_observation(n, n, u10=u + future_shift * (n > 280), v10=-u)
            for n, u in enumerate(wind)
        ]
        result_df = training.learned_wind_forecast(
            spark, write_table(tmp_path / name, "observations", rows)
        )
        return sorted(result_df.collect())

    baseline = run_forecast("plain", 0)
    perturbed = run_forecast("altered", 50)
    assert_same_rows(baseline[:24], perturbed[:24])
    assert baseline[24] != perturbed[24]


def test_network_gradient():
    rng = np.random.default_rng(0)
    model = Network.untrained(features=3, history=24, seed=0)
    batch = rng.normal(size=(9, 11)), rng.normal(size=(9, 4))
    params = rng.normal(size=model.parameters.shape)
    expected = numeric_gradient(
        lambda p: model.with_parameters(p).loss_and_gradient(*batch)[0], params
    )
    assert model.with_parameters(params).loss_and_gradient(*batch)[1] == pytest.approx(
        expected, abs=1e-5
    )


def test_pretraining_is_independent_of_partitioning(spark, odd_dir, monkeypatch):
    monkeypatch.setattr("windrow.models.network._BLOCKS_PER_SHARD", 4)
    blocks_df = step_model.build_training_blocks(
        *datasets.read_observations_with_axis(spark, odd_dir), 24, 1, ["train"]
    )
    config = PretrainingConfig(passes=2)
    single_partition, multi_partition = (
        pretrain(materialize(blocks_df.repartition(n)), config) for n in (1, 16)
    )
    assert multi_partition[0].parameters == pytest.approx(
        single_partition[0].parameters, abs=1e-9
    )
    assert_same_rows(multi_partition[1], single_partition[1])


def test_finetuning_beats_pretrained_network_on_test_split(
    spark, small_dir, tmp_path, out_dir
):
    model_dir = str(tmp_path / "model")
    losses = [
        row.train_loss
        for row in network.pretrain_network(spark, small_dir, model_dir).collect()
    ]
    assert losses[-1] < losses[0]
    runs = network.finetune_pretrained_network(spark, small_dir, model_dir).collect()
    assert all(run.epochs_run > 15 for run in runs)
    model_files = set(Path(model_dir).rglob("*"))
    best_run = min(
        (run for run in runs if run.phase == "fase3"), key=lambda run: run.best_val_loss
    )
    network.roll_out_finetuned(
        spark, small_dir, model_dir, best_run.checkpoint_path, out_dir
    )
    assert set(Path(model_dir).rglob("*")) == model_files

    last_step = max(
        scoring.evaluate_forecasts(spark, small_dir, rollout_dir=out_dir).collect()
    )
    assert last_step.skill_vs_base > 3 and last_step.skill_vs_persist > 3


def test_phases_start_from_previous_best_and_completed_runs_are_skipped(
    spark, odd_dir, out_dir
):
    network.pretrain_network(spark, odd_dir, out_dir, PretrainingConfig(passes=1))
    runs = sorted(
        network.finetune_pretrained_network(spark, odd_dir, out_dir).collect()
    )
    assert len(runs) == read_table(spark, odd_dir, "run_plans").count()
    trained_runs = [run for run in runs if run.epochs_run]
    assert trained_runs == [run for run in runs if run.skip_reason is None]
    assert len({run.started_from for run in trained_runs}) > 2
    for run in trained_runs:
        prior_checkpoints = [
            prior_run.checkpoint_path
            for prior_run in trained_runs[: trained_runs.index(run)]
            if prior_run.is_winner
            and prior_run.experiment_id == run.experiment_id
            and prior_run.phase != run.phase
        ]
        assert run.started_from == ["pretrained.ckpt", *prior_checkpoints][-1]

    mtimes = {
        path: path.stat().st_mtime_ns for path in Path(out_dir).glob("[0-9]/**/*")
    }
    assert (
        sorted(network.finetune_pretrained_network(spark, odd_dir, out_dir).collect())
        == runs
    )
    assert {
        path: path.stat().st_mtime_ns for path in Path(out_dir).glob("[0-9]/**/*")
    } == mtimes
    with pytest.raises(FileExistsError):
        network.pretrain_network(spark, odd_dir, out_dir)


def test_untrained_model_has_zero_skill_vs_persistence(spark, odd_dir, out_dir):
    zero_epoch_phases = [replace(phase, max_epochs=0) for phase in PHASES]
    summary_df = training.train_and_test_model(
        spark, odd_dir, out_dir, zero_epoch_phases
    )
    assert_same_rows(
        summary_df.select("step", "skill_vs_persist"), [(n, 0.0) for n in range(1, 13)]
    )
    assert scoring.forecast_coverage_audit(spark, odd_dir, out_dir).isEmpty()


def test_end_to_end_experiment_beats_persistence_and_resumes(spark, tiny_dir, out_dir):
    summary = training.train_and_test_model(spark, tiny_dir, out_dir).collect()
    assert len(summary) == 12 and max(summary).skill_vs_persist > 3
    assert Path(out_dir, "results/test_results_tuned.csv").is_file()
    assert_same_rows(training.train_and_test_model(spark, tiny_dir, out_dir), summary)
    assert len(list(Path(out_dir).glob("forecasts/commit=*"))) == 1


def make_varied_runs(spark, path: Path) -> list[sweep.Run]:
    """Create runs that vary in initial weights, learning rate, epoch limit and early stopping."""
    folder = TextFolder(spark, str(path))
    rng = np.random.default_rng(0)
    hyperparams = [(1e-4, 3, 0.0), (5e-5, 24, 0.0), (2e-4, 40, 1e9)]
    return [
        sweep.Run(
            folder.subfolder(index),
            replace(PHASES[1], max_epochs=epochs, min_delta=min_delta),
            learning_rate,
            rng.normal(0, 0.01, PERSISTENCE_WEIGHTS.shape),
        )
        for index, (learning_rate, epochs, min_delta) in enumerate(hyperparams)
    ]


def test_resumed_stacked_runs_write_same_files_as_individual_runs(
    spark, data, tmp_path, monkeypatch
):
    objectives = data.objectives("train", 6), *data.objectives("val", 6)
    expected = [
        run.finish(*objectives) for run in make_varied_runs(spark, tmp_path / "single")
    ]
    assert len({outcome.epochs_run for outcome in expected}) == 3
    original_write = TextFolder.write

    def write_or_crash(folder: TextFolder, name: str, text: str) -> None:
        if folder.uri.endswith("/2") and name.endswith("last.ckpt"):
            raise SimulatedCrash(name)
        original_write(folder, name, text)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(TextFolder, "write", write_or_crash)
        sweep.train_stacked_runs(
            make_varied_runs(spark, tmp_path / "stacked"), *objectives
        )
    assert (
        sweep.train_stacked_runs(
            make_varied_runs(spark, tmp_path / "stacked"), *objectives
        )
        == expected
    )
    individual_files, stacked_files = (
        {
            path.relative_to(root): path.read_text()
            for path in root.rglob("*")
            if path.is_file()
        }
        for root in (tmp_path / "single", tmp_path / "stacked")
    )
    assert stacked_files == individual_files
