-- uses: matrix_cells
SELECT folder, if(file = 'marginal_price.csv', 'price_eur_per_mwh', 'state_of_charge_mwh') AS measure,
       period, timestep, name, value
FROM matrix_cells WHERE file IN ('marginal_price.csv', 'state_of_charge.csv')
