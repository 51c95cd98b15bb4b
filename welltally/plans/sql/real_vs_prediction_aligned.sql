-- uses: published_predictions, monthly_oil
SELECT p.pozo_id, p.mes, date_trunc('month', p.mes) + INTERVAL 1 MONTH AS target_mes,
       y_hat_oil_bbl_next AS pred_oil_bbl_next, oil_bbl AS real_oil_bbl_next,
       y_hat_oil_bbl_next - oil_bbl AS error,
       CASE WHEN oil_bbl > 0 THEN 100 * (y_hat_oil_bbl_next - oil_bbl) / oil_bbl END AS error_pct
FROM published_predictions p
LEFT JOIN monthly_oil o
  ON o.pozo_id = p.pozo_id AND o.mes = date_trunc('month', p.mes) + INTERVAL 1 MONTH
