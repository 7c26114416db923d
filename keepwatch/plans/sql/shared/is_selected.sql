-- Whether a saved filter selects a user.
(countries IS NULL OR list_contains(countries, country))
AND (plans IS NULL OR list_contains(plans, subscription_type))
AND (churn_values IS NULL OR list_contains(churn_values, churned))
