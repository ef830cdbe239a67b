-- uses: history scoring
SELECT id, created_on, id_machine, p AS failure_probability, prediction,
    confidence AS prediction_probability, style
FROM scored
