-- uses: published_predictions, monthly_oil
SELECT pozo_id, mes, oil_bbl AS real_oil_bbl, y_hat_oil_bbl_next AS pred_oil_bbl_next,
       y_hat_oil_bbl_next - oil_bbl AS error
FROM published_predictions
LEFT JOIN monthly_oil USING (pozo_id, mes)
ORDER BY pozo_id, mes
