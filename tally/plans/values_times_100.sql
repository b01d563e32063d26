-- Every value times 100, key kept.
SELECT seq, k, v * 100 AS v100 FROM pairs
