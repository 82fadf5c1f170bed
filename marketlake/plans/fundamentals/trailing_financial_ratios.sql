WITH reported AS (
    SELECT * FROM refresh_statements WHERE isfinite(value)
), periods AS (
    SELECT DISTINCT symbol, period_end FROM refresh_statements WHERE statement = 'income_stmt'
), figures AS (
    SELECT periods.symbol, periods.period_end, statement || ': ' || item AS line,
           if(count(value) = 4, sum(value), NULL) AS trailed,
           max(value) FILTER (reported.period_end = periods.period_end) AS latest
    FROM periods
    LEFT JOIN reported ON reported.symbol = periods.symbol AND reported.period_end <= periods.period_end
                      AND date_diff('month', reported.period_end, periods.period_end) <= 11
    GROUP BY ALL
), wide AS (
    SELECT symbol, period_end,
           max(trailed) FILTER (line = 'income_stmt: Total Revenue') AS revenue_ttm,
           max(trailed) FILTER (line = 'income_stmt: Net Income') AS net_income_ttm,
           max(trailed) FILTER (line = 'cash_flow: Free Cash Flow') AS free_cash_flow_ttm,
           max(latest) FILTER (line = 'balance_sheet: Stockholders Equity') AS equity,
           max(latest) FILTER (line = 'balance_sheet: Total Debt') AS debt
    FROM figures GROUP BY ALL
)
SELECT * EXCLUDE (equity, debt), if(revenue_ttm > 0, net_income_ttm / revenue_ttm, NULL) AS net_margin,
       if(equity > 0, net_income_ttm / equity, NULL) AS return_on_equity,
       if(equity > 0, debt / equity, NULL) AS debt_to_equity
FROM wide
