-- uses: typed_updates
SELECT
    update_id, loan_id, act_period_dt, curr_rate, rem_months AS remain_term, ocltv AS cltv,
    orig_date_dt, first_pay_dt AS first_pay_date_dt, matr_dt_dt AS maturity_date_dt,
    servicer, prop AS property_type, occ_stat AS occupancy, num_bo AS num_borrowers
FROM typed_updates
WHERE upper(product) = 'FRM'
