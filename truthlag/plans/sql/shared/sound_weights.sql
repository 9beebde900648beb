SELECT * FROM model_weights
WHERE isfinite(intercept) AND len(weights) = 13 AND len([w FOR w IN weights IF isfinite(w)]) = 13
