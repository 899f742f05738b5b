SELECT cohort_month, month_1, month_3, month_6 FROM ($retention_matrix)
