"""Chances of viewers to come back, on made-up visits."""

from datetime import datetime, timedelta, timezone

from visitlens.operators import returning as R
from visitlens.plans import audience

CUTOFF = datetime(2026, 5, 17, tzinfo=timezone.utc)


def visits(spark, later=True):
    """Half of 200 viewers come on most days; the others came for two days, weeks before they are scored."""
    rows = []
    for user in range(200):
        days = range(user % 3, 75, 2 + user % 2) if user % 2 else (user % 30, user % 30 + 1)
        rows += [(f"{user}-{day}-{item}", user, item, CUTOFF + timedelta(days=day - 60, minutes=item)) for day in days for item in (1, 2)]
    rows = [r for r in rows if later or r[3] < CUTOFF]
    return spark.createDataFrame(rows, "event_id string, user_id long, item_id long, ts timestamp")


def test_regular_viewers_come_back(spark):
    scores, weights, errors = audience.score_returns(visits(spark), CUTOFF)
    got = {r.user_id: r.probability for r in scores.collect()}
    assert len(got) == 200 and all(0 <= p <= 1 for p in got.values())
    assert min(p for u, p in got.items() if u % 2) > max(p for u, p in got.items() if not u % 2)
    row = errors.first()
    assert row.n_viewers == 200 and row.error < row.error_of_share / 2


def test_one_outcome_and_no_viewers(spark):
    habits = spark.createDataFrame([(1, *[1.0] * len(R.HABITS), 1.0)], f"user_id long, {', '.join(f'{h} double' for h in R.HABITS)}, came_back double")
    known = habits.select(R.return_probability(R.fit_return_model(habits))).first()[0]
    unknown = habits.select(R.return_probability(R.fit_return_model(habits.limit(0)))).first()[0]
    assert abs(known - 2 / 3) < 1e-9 and unknown == 0.5


def test_job_beats_the_share_who_came_back(spark, data_root):
    scores = audience.viewer_return_scores(spark, f"{data_root}/sf0.01")
    assert scores.filter("probability is null or probability not between 0 and 1").count() == 0
    loaded = audience.Inputs(spark, f"{data_root}/sf0.01").loaded
    row = R.squared_errors(R.with_outcome(scores, loaded, CUTOFF)).first()
    assert row.error < row.error_of_share
