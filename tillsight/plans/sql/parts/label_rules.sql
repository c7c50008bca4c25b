-- The label rules as ranges; the lower end is included and the upper end is not.
SELECT label, r_from::DOUBLE AS r_from, r_to::DOUBLE AS r_to, f_from::DOUBLE AS f_from,
    f_to::DOUBLE AS f_to, m_from::DOUBLE AS m_from, m_to::DOUBLE AS m_to
FROM (
    VALUES
        ('Champion', '-inf', '30', '5', 'inf', '8000', 'inf'),
        ('Loyal/High Value', '30', 'inf', '5', 'inf', '8000', 'inf'),
        ('New Customer', '-inf', '30', '-inf', '30', '-inf', '1000'),
        ('At-Risk/Churned', '90', 'inf', '-inf', '30', '-inf', '1000')
) AS rules (label, r_from, r_to, f_from, f_to, m_from, m_to)
