SELECT period, fsum(value) AS billings FROM ${period_facts} GROUP BY period ORDER BY period
