-- uses: remaining_production as production_feed, remaining_costs as cost_feed
-- uses: remaining_prices as price_feed, gold_monthly_kpis
SELECT * FROM gold_monthly_kpis
