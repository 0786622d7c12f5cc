SELECT franchise_id, format('{} {}', first_name, last_name) AS franchise_owner_name,
       city AS franchise_city, country AS franchise_country, e_mail AS franchise_email
FROM franchise
