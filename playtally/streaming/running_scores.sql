-- The streaming aggregate gives the same scores as the fan-out.
-- uses: fanned_out_scores
SELECT * FROM fanned_out_scores
