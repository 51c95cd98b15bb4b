-- uses: gold_monthly_kpis
WITH latest_scores AS (
    SELECT pozo_id, make_timestamp(epoch_us(f.mes)) AS mes, risk_score
    FROM issued_forecasts f
    WHERE isfinite(risk_score)
      AND f.mes = (SELECT max(mes) FROM issued_forecasts WHERE isfinite(risk_score))
    QUALIFY row_number() OVER (PARTITION BY pozo_id ORDER BY issued_at DESC, run_id DESC) = 1
)
SELECT pozo_id, mes, risk_score, rank() OVER (ORDER BY risk_score DESC) AS risk_rank,
       oil_bbl, lifting_cost_usd_bbl, margen_usd
FROM latest_scores
LEFT JOIN gold_monthly_kpis USING (pozo_id, mes)
WHERE risk_score >= 0.5
