-- uses: domain_values
SELECT * FROM domain_values
