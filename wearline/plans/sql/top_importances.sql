-- uses: scores
SELECT run_id, method_name, feature, score, place FROM scores WHERE place <= 15
