"""Request scoring against plain Python over the stored models."""

from __future__ import annotations

import json
import math
import os

import pytest

from lakeloom.jobs import serving


def plain_score(model, features):
    def value(name):
        return features.get(name, 0.0)

    total = model.intercept + sum(w.weight * value(w.feature) for w in model.weights)
    for rule in model.rules:
        if all((t.above is None or value(t.feature) > t.above) and (t.upto is None or value(t.feature) <= t.upto) for t in rule.tests):
            total += rule.value
    return total


@pytest.mark.parametrize(("job", "prefix"), [(serving.laptop_request_scoring, "laptop-price-"), (serving.churn_request_scoring, "churn-risk-")])
def test_answers_come_from_the_stored_model(spark, data_root, job, prefix):
    folder = os.path.join(data_root, "sf0.01")
    read = lambda name: spark.read.parquet(f"{folder}/{name}.parquet").collect()
    models = {m.event_id: m for m in read("served_models")}
    registered = {(e.model_name, e.version): e.event_id for e in sorted(read("model_versions"), key=lambda e: (e.event_time, e.event_id), reverse=True) if e.action == "register"}
    payloads = {r.request_id: r for r in read("score_requests") if r.endpoint.startswith(prefix)}
    answers, seen = job(spark, folder).collect(), set()
    assert {a.request_id for a in answers} == set(payloads)
    for a in answers:
        request = payloads[a.request_id]
        if a.error in ("model_not_found", "no_model_named"):
            assert a.resolved_version is None and (request.model_ref is None) == (a.error == "no_model_named")
        if a.error:
            assert a.prediction is None
            continue
        model = models[registered[a.model_name, a.resolved_version]]
        split = json.loads(request.payload)["dataframe_split"]
        features = {}
        for name, cell in zip(split["columns"], split["data"][a.row_index]):
            try:
                features[name] = None if cell is None else float(cell)
            except ValueError:
                features[f"{name}_{cell}"] = 1.0
        if None in features.values():
            continue
        score = plain_score(model, features)
        seen.add((model.output, bool(model.rules)))
        if prefix == "laptop-price-":
            assert a.prediction == pytest.approx(math.exp(score) if model.output == "log_price" else score)
        else:
            assert a.prediction == (score > 0)
            assert a.probability == (pytest.approx(1 / (1 + math.exp(-score))) if model.output == "churn" else None)
    assert len(seen) > 1
