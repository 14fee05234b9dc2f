SELECT transaction_id, user_id, transaction_date, product_amount, cashback,
       coalesce(transaction_date::DATE < activation_date, false) AS before_activation,
       coalesce((transaction_date::DATE - birth_date) / 365.25 < 18, false) AS under_age
FROM raw_transactions JOIN user_profiles USING (user_id)
WHERE before_activation OR under_age
