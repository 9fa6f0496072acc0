"""DuckDB SQL stating what the dataset, voting and evaluation jobs return.

Built on the labeled-table CTEs of ``features_sql``; computed doubles are
rounded to 6 decimals as the jobs present them.
"""

from __future__ import annotations

from candela.plans.features_sql import LABELED_CTES
from candela.schemas import MODEL_FEATURES

_Q = {"open": '"open"', "close": '"close"', "return": '"return"', "ignore": '"ignore"'}


def _q(c: str) -> str:
    return _Q.get(c, c)


SPLIT_CTES = f"""{LABELED_CTES},
split_rows AS (
  SELECT *, CASE WHEN rn > n - floor(n * 0.15::DOUBLE) THEN 'test'
                 WHEN rn > n - floor(n * 0.15::DOUBLE) - floor(n * 0.10::DOUBLE) THEN 'validation'
                 ELSE 'train' END AS split
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, "interval" ORDER BY open_time) AS rn,
               count(*) OVER (PARTITION BY symbol, "interval") AS n FROM labeled)
),
voted AS (
  SELECT *,
    CAST(CASE WHEN c0 >= c1 AND c0 >= c2 THEN 0 WHEN c1 >= c2 THEN 1 ELSE 2 END AS INTEGER) AS pred_majority,
    CAST(CASE WHEN cnt_rf = greatest(c0, c1, c2) THEN pred_rf
              WHEN cnt_xgb = greatest(c0, c1, c2) THEN pred_xgb ELSE pred_lgbm END AS INTEGER) AS signal_label
  FROM (
    SELECT *,
      (pred_rf = 0)::INT + (pred_xgb = 0)::INT + (pred_lgbm = 0)::INT AS c0,
      (pred_rf = 1)::INT + (pred_xgb = 1)::INT + (pred_lgbm = 1)::INT AS c1,
      (pred_rf = 2)::INT + (pred_xgb = 2)::INT + (pred_lgbm = 2)::INT AS c2,
      (pred_rf = pred_rf)::INT + (pred_xgb = pred_rf)::INT + (pred_lgbm = pred_rf)::INT AS cnt_rf,
      (pred_rf = pred_xgb)::INT + (pred_xgb = pred_xgb)::INT + (pred_lgbm = pred_xgb)::INT AS cnt_xgb
    FROM (
      SELECT *,
        CAST(CASE WHEN rsi < 47 THEN 1 WHEN rsi > 53 THEN 2 ELSE 0 END AS INTEGER) AS pred_rf,
        CAST(CASE WHEN "close" < 0.98 * sma_14 THEN 1 WHEN "close" > 1.02 * sma_14 THEN 2 ELSE 0 END AS INTEGER) AS pred_xgb,
        CAST(CASE WHEN "return" > 0.03 THEN 1 WHEN "return" < -0.03 THEN 2 ELSE 0 END AS INTEGER) AS pred_lgbm
      FROM split_rows))
),
long_preds AS (
  SELECT symbol, "interval", split, m.model, label AS truth, m.predicted
  FROM voted, (SELECT unnest([
      {{'model': 'rf', 'predicted': pred_rf}}, {{'model': 'xgb', 'predicted': pred_xgb}},
      {{'model': 'lgbm', 'predicted': pred_lgbm}}, {{'model': 'majority', 'predicted': pred_majority}}]) AS m)
  WHERE split IN ('validation', 'test')
),
label_sets AS (
  SELECT DISTINCT symbol, "interval", model, split, l AS label FROM (
    SELECT symbol, "interval", model, split, truth AS l FROM long_preds
    UNION ALL SELECT symbol, "interval", model, split, predicted FROM long_preds)
),
cells AS (
  SELECT t.symbol, t."interval", t.model, t.split, t.label AS truth, p.label AS predicted,
         (SELECT count(*) FROM long_preds x WHERE x.symbol = t.symbol AND x."interval" = t."interval"
            AND x.model = t.model AND x.split = t.split AND x.truth = t.label AND x.predicted = p.label) AS "count"
  FROM label_sets t JOIN label_sets p USING (symbol, "interval", model, split)
),
report AS (
  SELECT symbol, "interval", model, split, truth AS label,
         CASE WHEN pred_n = 0 THEN 0.0 ELSE tp / pred_n END AS "precision",
         CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall, support
  FROM (
    SELECT symbol, "interval", model, split, truth,
           sum("count") FILTER (WHERE truth = predicted)::DOUBLE AS tp,
           sum("count")::BIGINT AS support,
           (SELECT sum(c2."count") FROM cells c2 WHERE c2.symbol = c.symbol AND c2."interval" = c."interval"
              AND c2.model = c.model AND c2.split = c.split AND c2.predicted = c.truth) AS pred_n
    FROM cells c GROUP BY symbol, "interval", model, split, truth)
),
report_f1 AS (
  SELECT *, CASE WHEN "precision" + recall = 0 THEN 0.0 ELSE 2 * "precision" * recall / ("precision" + recall) END AS f1
  FROM report
)"""

CHRONO_SPLIT_SQL = f'{SPLIT_CTES}\nSELECT symbol, "interval", open_time, split FROM split_rows'

CLASS_WEIGHTS_SQL = f"""{SPLIT_CTES}
SELECT symbol, "interval", label, train_rows,
       sum(train_rows) OVER (PARTITION BY symbol, "interval") / (count(*) OVER (PARTITION BY symbol, "interval") * train_rows) AS weight
FROM (SELECT symbol, "interval", label, count(*) AS train_rows FROM split_rows WHERE split = 'train'
      GROUP BY symbol, "interval", label)"""

_FEATURE_LIST = ", ".join(f"'{f}'" for f in MODEL_FEATURES)
_UNPIVOT = "UNPIVOT (SELECT symbol, \"interval\", open_time, split, " + ", ".join(
    f"CAST({_q(f)} AS DOUBLE) AS {_q(f)}" for f in MODEL_FEATURES
) + " FROM split_rows) ON " + ", ".join(_q(f) for f in MODEL_FEATURES) + " INTO NAME feature VALUE x"

SCALER_FIT_SQL = f"""{SPLIT_CTES},
long AS ({_UNPIVOT})
SELECT symbol, "interval", feature, avg(x) AS mean,
       CASE WHEN stddev_pop(x) = 0 THEN 1.0 ELSE stddev_pop(x) END AS scale
FROM long WHERE split = 'train' GROUP BY symbol, "interval", feature"""

SCALER_APPLY_SQL = f"""{SPLIT_CTES},
long AS ({_UNPIVOT}),
stats AS (
  SELECT symbol, "interval", feature, avg(x) AS mean,
         CASE WHEN stddev_pop(x) = 0 THEN 1.0 ELSE stddev_pop(x) END AS scale
  FROM long WHERE split = 'train' GROUP BY symbol, "interval", feature
)
SELECT symbol, "interval", open_time, feature, (x - mean) / scale AS value
FROM long JOIN stats USING (symbol, "interval", feature)"""

ALWAYS_NEUTRAL_BASELINE_SQL = f"""{SPLIT_CTES}
SELECT symbol, "interval", split, count(*) AS "rows", count(*) FILTER (WHERE label = 0) AS neutral_rows,
       (count(*) FILTER (WHERE label = 0)) / count(*) AS accuracy
FROM split_rows GROUP BY symbol, "interval", split"""

ASSEMBLE_XY_SQL = f"""{SPLIT_CTES}
SELECT symbol, "interval", open_time, split,
       [{', '.join(f'CAST({_q(f)} AS DOUBLE)' for f in MODEL_FEATURES)}] AS features,
       label
FROM split_rows"""

MODEL_INPUT_PROJECTION_SQL = f"""{LABELED_CTES}
SELECT symbol, "interval", open_time,
       {', '.join(map(_q, MODEL_FEATURES))}
FROM labeled"""

CHOOSE_FEATURES_SQL = "SELECT CAST(p AS INTEGER) AS position, f AS feature FROM (SELECT unnest(range(1, 26)) AS p, unnest([" + _FEATURE_LIST + "]) AS f)"

RULE_VOTES_SQL = f'{SPLIT_CTES}\nSELECT symbol, "interval", open_time, pred_rf, pred_xgb, pred_lgbm FROM voted'
VOTE_LOWEST_SQL = f'{SPLIT_CTES}\nSELECT symbol, "interval", open_time, pred_majority FROM voted'
VOTE_FIRST_SQL = f'{SPLIT_CTES}\nSELECT symbol, "interval", open_time, signal_label FROM voted'
VOTE_CONFIDENCE_SQL = f"""{SPLIT_CTES}
SELECT symbol, "interval", open_time,
       CASE signal_label WHEN 0 THEN 'neutral' WHEN 1 THEN 'pump' ELSE 'crash' END AS signal,
       ((pred_rf = signal_label)::INT + (pred_xgb = signal_label)::INT + (pred_lgbm = signal_label)::INT) / 3.0 AS confidence,
       pred_rf AS vote_rf, pred_xgb AS vote_xgb, pred_lgbm AS vote_lgbm
FROM voted"""

SIGNAL_COUNTS_SQL = f"""{SPLIT_CTES}
SELECT symbol, "interval", pred_majority,
       CASE pred_majority WHEN 0 THEN 'neutral' WHEN 1 THEN 'pump' ELSE 'crash' END AS signal, count(*) AS "rows"
FROM voted GROUP BY symbol, "interval", pred_majority"""

VOTE_TIE_DISAGREEMENT_SQL = f"""{SPLIT_CTES}
SELECT symbol, "interval", count(*) AS "rows",
       count(*) FILTER (WHERE pred_rf <> pred_xgb AND pred_rf <> pred_lgbm AND pred_xgb <> pred_lgbm) AS three_way_ties,
       count(*) FILTER (WHERE pred_majority <> signal_label) AS disagreements
FROM voted GROUP BY symbol, "interval\""""

CONFUSION_MATRIX_SQL = f'{SPLIT_CTES}\nSELECT symbol, "interval", model, split, truth, predicted, "count" FROM cells'

ACCURACY_SQL = f"""{SPLIT_CTES}
SELECT symbol, "interval", model, split, count(*) AS "rows",
       (count(*) FILTER (WHERE truth = predicted)) / count(*) AS accuracy
FROM long_preds GROUP BY symbol, "interval", model, split"""

CLASS_REPORT_SQL = f"""{SPLIT_CTES}
SELECT symbol, "interval", model, split, label, "precision" AS "precision", recall AS recall,
       f1 AS f1, support
FROM report_f1"""

AVERAGED_METRICS_SQL = f"""{SPLIT_CTES}
SELECT symbol, "interval", model, split,
       avg("precision") AS macro_precision, avg(recall) AS macro_recall, avg(f1) AS f1_macro,
       sum("precision" * support) / sum(support) AS weighted_precision,
       sum(recall * support) / sum(support) AS weighted_recall,
       sum(f1 * support) / sum(support) AS weighted_f1
FROM report_f1 GROUP BY symbol, "interval", model, split"""
