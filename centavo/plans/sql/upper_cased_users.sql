SELECT id_usuario, upper(nome) AS nome, upper(email) AS email, upper(telefone) AS telefone, data_nascimento,
       upper(genero) AS genero, upper(estado_civil) AS estado_civil, upper(ocupacao) AS ocupacao,
       upper(faixa_renda) AS faixa_renda, upper(estado) AS estado, upper(dispositivo) AS dispositivo, data_ativacao
FROM raw_users
