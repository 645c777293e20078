SELECT * FROM {{customer_profile missing=''}}
