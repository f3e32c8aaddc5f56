"""What the power fit returns, stated in plain DuckDB SQL over the input tables. Tests compare the two."""

from stormcell.plans.masters.plain_sql import PERIODS_CTE

POWER_FIT_SQL = f"""
WITH {PERIODS_CTE}
SELECT rnc_id, nodeb_id, cell_id, count(*) AS n_periods,
       avg(c41009) - avg(c41007) * covar_pop(c41009, c41007) / var_pop(c41007) AS idle_dbm,
       covar_pop(c41009, c41007) / var_pop(c41007) AS db_per_user,
       if(count(DISTINCT c41009) > 1, pow(corr(c41009, c41007), 2), NULL) AS r_squared
FROM periods WHERE c41007 IS NOT NULL AND c41009 IS NOT NULL AND c41010 = 0
GROUP BY ALL HAVING count(*) >= 30 AND count(DISTINCT c41007) > 1
"""
