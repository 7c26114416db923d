[gender, country, subscription_type, payment_method, primary_device, favorite_genre]
